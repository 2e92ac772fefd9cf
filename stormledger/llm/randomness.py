"""Tests of whether a token was drawn at random from its alphabet, as built-in expressions."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm.expressions import array_sum, let

# The alphabets that keys are written in, the narrowest first. All have an even size.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# P-values are rounded up to grades of 2 ** (-grade / 16), so that a corpus yields a histogram of bounded size.
GRADES_PER_HALVING = 16
MAX_GRADE = 1024
# Nearly all tokens with a p-value above this are random, which tells how many random ones there are.
CLEARLY_RANDOM_THRESHOLD = 0.1


@dataclass(frozen=True)
class ErrorRates:
    """The false-discovery rates to hold within each class of encoding and length.

    `dismissed` is the share of random tokens among those set aside as ordinary text, and `reported` the
    share of ordinary text among those reported as random.
    """

    dismissed: float = 0.01
    reported: float = 0.05


def assess_randomness(token: Column) -> Column:
    """A token's inferred `encoding`, its `stratum` of encoding and length, and the `grade` of its combined p-value.

    The encoding is the narrowest that has all the token's characters; without one the result is null.
    """

    def if_written_in(name: str, letters: Column) -> Column:
        return F.when(
            F.btrim(token, letters) == "",
            F.struct(F.lit(name).alias("name"), letters.alias("letters")),
        )

    def graded(encoding: Column) -> Column:
        p_values = run_randomness_tests(token, encoding["letters"]).values()
        # Bonferroni's bound, which holds although the tests depend on each other.
        combined = F.least(F.least(*p_values) * len(p_values), F.lit(1.0))
        grade = (
            -F.log2(F.greatest(combined, F.lit(2 ** (-MAX_GRADE / GRADES_PER_HALVING))))
            * GRADES_PER_HALVING
        )
        length_class = F.floor(2 * F.log2(F.length(token)))
        result = F.struct(
            encoding["name"].alias("encoding"),
            F.concat_ws("/", encoding["name"], length_class).alias("stratum"),
            grade.cast("int").alias("grade"),
        )
        return F.when(encoding.isNotNull(), result)

    return let(
        F.coalesce(
            *(
                if_written_in(name, F.lit(letters))
                for name, letters in ENCODINGS.items()
            )
        ),
        graded,
    )


def run_randomness_tests(token: Column, alphabet: Column) -> dict[str, Column]:
    """The p-values of four tests of the hypothesis that the characters are independent and uniform.

    Two are chi-squared tests: of single symbols, and of lower case, upper case and the rest, which has
    more power on short tokens. One counts the runs in the lower and upper half of the alphabet, and one
    takes the correlation between neighbouring characters.
    """
    length = F.length(token).cast("double")
    size = F.length(alphabet).cast("double")

    def misfit(observed: Column, symbols: Column) -> Column:
        expected = length * symbols / size
        return F.when(symbols > 0, F.pow(observed - expected, 2) / expected).otherwise(
            0.0
        )

    def count(text: Column, characters: str) -> Column:
        return F.regexp_count(text, F.lit(characters))

    def over_neighbours(term: Callable[[Column, Column], Column]) -> Column:
        centred = F.transform(
            F.split(token, ""),
            lambda symbol: F.position(symbol, alphabet) - (size + 1) / 2,
        )
        pairs = F.length(token) - 1
        terms = let(
            centred,
            lambda values: F.zip_with(
                F.slice(values, 1, pairs), F.slice(values, 2, pairs), term
            ),
        )
        return array_sum(terms, "double")

    by_symbol = F.transform(
        F.split(alphabet, ""),
        lambda s: misfit(length - F.length(F.replace(token, s)), F.lit(1)),
    )
    classes = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
    by_class = sum(
        misfit(count(token, kind), count(alphabet, kind)) for kind in classes
    )
    class_count = sum(alphabet.rlike(kind).cast("int") for kind in classes)
    changes = over_neighbours(lambda a, b: (a * b < 0).cast("double"))
    covariance = over_neighbours(lambda a, b: a * b)
    return {
        "symbols": _chi_squared_tail(array_sum(by_symbol, "double"), size - 1),
        "classes": _chi_squared_tail(by_class, class_count - 1),
        "runs": 2
        * _normal_tail(F.abs(2 * changes - (length - 1)) / F.sqrt(length - 1)),
        "serial": 2
        * _normal_tail(
            F.abs(covariance) / ((size * size - 1) / 12 * F.sqrt(length - 1))
        ),
    }


def compute_dismissal_thresholds(assessed: DataFrame, rates: ErrorRates) -> DataFrame:
    """For each `stratum` that has ordinary tokens, the `grade` from which on its tokens are set aside.

    The tests have little power on short tokens and much on long ones, so each stratum gets its own cut.
    The Benjamini-Hochberg rule sets aside what is significantly not random. If more tokens then remain
    than the estimated number of random ones (Storey, 2002) explains, the cut moves on until they do.
    """
    stratum = Window.partitionBy("stratum")
    p_value = F.pow(2.0, -F.col("grade") / GRADES_PER_HALVING)
    from_here_on = F.sum("count").over(stratum.orderBy(F.desc("grade")))
    total = F.sum("count").over(stratum)
    is_significant = p_value <= rates.dismissed * from_here_on / total

    clear = F.sum(
        F.when(p_value > CLEARLY_RANDOM_THRESHOLD, F.col("count")).otherwise(0)
    ).over(stratum)
    # The allowance for chance keeps a handful of keys in a small corpus from counting as an excess.
    random_tokens = (clear + F.sqrt(clear) + 1) / (1 - CLEARLY_RANDOM_THRESHOLD)
    up_to_here = total - from_here_on + F.col("count")
    is_excess = (p_value <= CLEARLY_RANDOM_THRESHOLD) & (
        random_tokens * (1 - p_value) < (1 - rates.reported) * up_to_here
    )

    histogram = (
        assessed.groupBy("stratum", "grade")
        .count()
        .withColumn("dismissed", is_significant | is_excess)
    )
    return (
        histogram.filter("dismissed")
        .groupBy("stratum")
        .agg(F.min("grade").alias("grade"))
    )


def _normal_tail(z: Column) -> Column:
    """P(Z > z), to within 0.3% of its value (Börjesson and Sundberg, 1979)."""

    def tail(x: Column) -> Column:
        beyond = F.exp(-x * x / 2) / (
            math.sqrt(2 * math.pi) * (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        )
        return F.when(x >= 0, beyond).otherwise(1 - beyond)

    return let(z, tail)


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """The upper tail by the cube-root transform of Wilson and Hilferty."""
    variance = 2.0 / (9.0 * freedom)
    return _normal_tail((F.cbrt(statistic / freedom) - 1 + variance) / F.sqrt(variance))
