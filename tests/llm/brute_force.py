"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from hashlib import sha256
from itertools import groupby, pairwise
from string import punctuation

import xxhash

Document = tuple[int | None, str | None]


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(values: list | bytes, length: int) -> list:
    values = values if isinstance(values, bytes) else tuple(values)
    return [values[start : start + length] for start in range(len(values) - length + 1)]


def runs(positions: set[int]) -> list[tuple[int, int]]:
    groups = [
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def listed(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def contamination(
    docs: list[Document], items: list[Document], length: int = 10
) -> list[tuple]:
    """Return (doc_id, word count, contaminated word spans, matched item ids) for each document."""

    def normalize_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        words = normalize_words(text)
        for window in windows(words, min(length, len(words))) if words else []:
            item_ids_by_window.setdefault(window, set()).add(item_id)
    results = []
    window_sizes = {len(window) for window in item_ids_by_window}
    for doc_id, text in docs:
        words = normalize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in window_sizes:
            for start, window in enumerate(windows(words, size)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[window]
        results.append(
            (doc_id, len(words), runs(hit_positions), sorted(matched_ids - {None}))
        )
    return results


def pattern_secrets(text: str | None) -> list[tuple]:
    assignment = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_duplicate_substrings(docs: list[Document], length: int = 50) -> list[tuple]:
    """Return (doc_id, byte count, removed spans, remaining bytes) for each document."""
    ranked = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_ranks: dict[bytes, float] = {}
    for _, rank, data in sorted(ranked, key=lambda doc: -doc[1]):
        min_ranks.update(dict.fromkeys(windows(data, length), rank))
    results = []
    for doc_id, rank, data in ranked:
        starts = [
            start
            for start, window in enumerate(windows(data, length))
            if min_ranks[window] < rank
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        remaining_bytes = bytes(byte for i, byte in enumerate(data) if i not in removed)
        results.append((doc_id, len(data), runs(removed), remaining_bytes))
    return results


def remove_duplicate_passages(docs: list[Document], length: int = 35) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining words) for each document."""
    counts = Counter(
        window for _, text in docs for window in windows(tokenize(text), length)
    )
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        starts = [
            start
            for start, window in enumerate(windows(words, length))
            if counts[window] > 1
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return results


def compute_repetition_counts(text: str | None, lengths: list[int]) -> dict[str, int]:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    trigrams = Counter(windows(words, 3))
    repeat_positions = {
        i + k
        for i, trigram in enumerate(windows(words, 3))
        if trigrams[trigram] > 1
        for k in range(3)
    }
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines for word in tokenize(line)
        ),
        "n_repeat_words": len(repeat_positions),
    }
    for length in lengths:
        seen, duplicate_positions = set(), set()
        for start, window in enumerate(windows(words, length)):
            duplicate_positions.update(
                range(start, start + length) if window in seen else ()
            )
            seen.add(window)
        counts[f"dup_{length}gram_chars"] = sum(
            len(words[i]) for i in duplicate_positions
        )
    return counts


def plain_personal_data(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        digits = extract_digits(value)[::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
        return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    text = text or ""
    return [
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


def simhash(text: str | None, length: int = 4) -> int:
    words = tokenize(ascii_lower(text))
    shingles = windows(words, min(length, len(words))) if words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def group_by_hamming_distance(
    fingerprints: set[int], max_distance: int
) -> list[set[int]]:
    groups, unvisited = [], set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        groups.append(set(members))
    return groups


def find_near_duplicates(docs: list[Document], max_distance: int = 4) -> list[tuple]:
    """Return (doc_id, unsigned fingerprint, component_id) for each document."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    results = []
    for group in group_by_hamming_distance(
        {value for _, value in fingerprints}, max_distance
    ):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        results += [(doc_id, value, component_id) for doc_id, value in members]
    return results


def find_nearest_neighbors(
    rows: Sequence[tuple], queries: Sequence[tuple], k: int
) -> list[tuple]:
    """Return (query_id, rank, vec_id, cosine) for each query's k nearest same-dimension vectors, excluding itself."""

    def cosine(a: Sequence[float], b: Sequence[float]) -> float:
        return math.sumprod(a, b) / (
            math.sqrt(math.sumprod(a, a)) * math.sqrt(math.sumprod(b, b))
        )

    results = []
    for query_id, query in dict(queries).items():
        candidates = {
            (-cosine(query, v), vec_id)
            for vec_id, v in rows
            if vec_id != query_id and len(v) == len(query)
        }
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def kmeans(
    rows: Sequence[tuple], n_clusters: int, iterations: int, scale: int, seed: int
) -> tuple[list, list]:
    """Run k-means with full scans and return (vec_id, cluster, squared distance) for each row, plus the centroids."""
    vectors = [
        (vec_id, [math.floor(scale * x) for x in vector]) for vec_id, vector in rows
    ]
    shuffled = sorted(
        vectors,
        key=lambda row: (row[0] is None, sha256_hex(f"{seed}:{row[0]}"), row[1]),
    )
    centroids = [vector for _, vector in shuffled[:n_clusters]]

    def assign() -> list[tuple[int, int]]:
        return [
            min(
                (sum((a - b) ** 2 for a, b in zip(v, c)), n)
                for n, c in enumerate(centroids)
            )
            for _, v in vectors
        ]

    for _ in range(iterations):
        vectors_by_cluster = defaultdict(list)
        for (_, vector), (_, cluster) in zip(vectors, assign()):
            vectors_by_cluster[cluster].append(vector)
        for cluster, members in vectors_by_cluster.items():
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (vec_id, cluster, distance)
        for (vec_id, _), (distance, cluster) in zip(vectors, assign())
    ], centroids


def rank_by_importance(
    docs: Sequence[Document],
    target_docs: Sequence[Document],
    max_ngram: int = 2,
    buckets: int = 10_000,
    percent: int = 25,
    min_words: int = 20,
) -> list[tuple]:
    """Return (doc_id, feature count, weight, score, rank) for each document."""

    def normalize_words(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def featurize(text: str | None) -> list[int]:
        words = normalize_words(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_ngram + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % buckets for ngram in ngrams]

    raw, target = (
        Counter(b for _, text in corpus for b in featurize(text))
        for corpus in (docs, target_docs)
    )
    n_raw = raw.total() + buckets
    n_target = target.total() + buckets
    log_ratios = {
        b: math.floor(
            1000 * math.log((target[b] + 1) * n_raw / ((raw[b] + 1) * n_target))
        )
        for b in raw
    }
    rows, eligible = [], []
    for doc_id, text in docs:
        features = featurize(text)
        weight = sum(map(log_ratios.get, features)) // max(len(features), 1)
        uniform = (
            int(sha256_hex(f"7:{'' if doc_id is None else doc_id}")[:8], 16) + 0.5
        ) / 2**32
        rows.append(
            [
                doc_id,
                len(features),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
                None,
            ]
        )
        if len(normalize_words(text)) >= min_words:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[-1] = rank
    return list(map(tuple, rows))


def compute_log_weights(
    texts: Sequence[str | None], target_texts: Sequence[str], buckets: int
) -> list[float | None]:
    """Return the log importance weight of each text, using `texts` as the raw corpus."""
    punct = re.escape(punctuation)
    multiplier = 0x9E3779B97F4A7C15

    def featurize(text: str | None) -> list[int]:
        tokens = re.findall(rf"[{punct}]+|[^{punct}\x20\x09-\x0D]+", text or "")
        hashes = [
            int.from_bytes(xxhash.xxh3_128_digest(token.encode())[:8], "little")
            for token in tokens
        ]
        bigrams = [
            1 if a == b else (a * multiplier + b) % 2**64
            for a, b in pairwise([0, *hashes])
        ]
        mixed = [(bigram ^ bigram >> 32) * multiplier % 2**64 for bigram in bigrams]
        return [
            (value >> 32) * buckets >> 32
            for value in hashes + [value ^ value >> 29 for value in mixed]
        ]

    raw, target = (
        Counter(b for text in corpus for b in featurize(text))
        for corpus in (texts, target_texts)
    )
    expected = [
        raw[bucket] * target.total() / raw.total() + 5 for bucket in range(buckets)
    ]
    smoothed = []
    for bucket, mean in enumerate(expected):
        residual = target[bucket] + 5 - mean
        smoothed.append(
            mean
            + math.copysign(
                max(abs(residual) - 2 * math.sqrt(mean) - mean / 4, 0), residual
            )
        )
    log_ratios = [
        math.log(count / sum(smoothed) / (mean / sum(expected)))
        for count, mean in zip(smoothed, expected)
    ]
    return [
        sum(log_ratios[bucket] for bucket in features) if features else None
        for features in map(featurize, texts)
    ]


def compute_randomness_grade(token: str, encodings: dict[str, str]) -> tuple[str, int]:
    """Return the token's stratum and its grade, a scaled negative log of four randomness tests' combined p-value."""
    name, alphabet = next(
        (name, alphabet)
        for name, alphabet in encodings.items()
        if set(token) <= set(alphabet)
    )
    size, n_pairs = len(alphabet), len(token) - 1

    def normal_tail(z: float) -> float:
        tail = (
            math.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * abs(z) + 0.339 * math.sqrt(z * z + 5.51))
        )
        return tail if z >= 0 else 1 - tail

    def chi_square_p_value(categorize) -> float:
        observed = Counter(map(categorize, token))
        bins = Counter(map(categorize, alphabet))
        statistic = sum(
            (observed[k] - len(token) * n / size) ** 2 / (len(token) * n / size)
            for k, n in bins.items()
        )
        variance = 2 / 9 / (len(bins) - 1)
        return normal_tail(
            (math.cbrt(statistic / (len(bins) - 1)) - 1 + variance)
            / math.sqrt(variance)
        )

    products = [
        a * b
        for a, b in pairwise(
            alphabet.index(symbol) - (size - 1) / 2 for symbol in token
        )
    ]
    p_values = [
        chi_square_p_value(str),
        chi_square_p_value(lambda symbol: (symbol.islower(), symbol.isupper())),
        2
        * normal_tail(
            abs(2 * sum(value < 0 for value in products) - n_pairs) / math.sqrt(n_pairs)
        ),
        2
        * normal_tail(
            abs(sum(products)) / ((size * size - 1) / 12) / math.sqrt(n_pairs)
        ),
    ]
    return f"{name}/{int(2 * math.log2(len(token)))}", int(
        -16 * math.log2(max(min(4 * min(p_values), 1), 2**-64))
    )


def dismissal_cuts(
    grades: Sequence[tuple[str, int]], dismissal_fdr: float, report_fdr: float
) -> dict[str, int]:
    """Return the lowest grade per stratum at which tokens are significantly non-random or too frequent to be random."""
    thresholds = {}
    for stratum, grade in sorted(grades, reverse=True):
        p_values, p_value = [
            2 ** (-other / 16) for name, other in grades if name == stratum
        ], 2 ** (-grade / 16)
        n_nonsignificant = sum(p > 0.1 for p in p_values)
        expected_random = (
            (n_nonsignificant + math.sqrt(n_nonsignificant) + 1) / 0.9 * (1 - p_value)
        )
        is_excess = p_value <= 0.1 and expected_random < (1 - report_fdr) * sum(
            p >= p_value for p in p_values
        )
        if is_excess or p_value <= dismissal_fdr * sum(
            p <= p_value for p in p_values
        ) / len(p_values):
            thresholds[stratum] = grade
    return thresholds
