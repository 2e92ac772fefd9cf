"""Read text files line by line in a given encoding. Invalid input is rejected rather than repaired.

Spreadsheets and databases often export UTF-16 or single-byte code pages. These files are split into lines at the
byte level so that they remain splittable across tasks, and each line is decoded with built-in Spark functions.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.sources.files import literal_path

UTF_8 = "utf-8"

# Maps Python codec names to Spark charset names. Byte order defaults to little-endian, as written by Windows.
UTF_16 = {"utf-16": "UTF-16LE", "utf-16-le": "UTF-16LE", "utf-16-be": "UTF-16BE"}

LATIN_1 = bytes(range(256)).decode("latin-1")
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def read_lines(
    spark: SparkSession, path: str, encoding: str = UTF_8, keep_returns: bool = False
) -> DataFrame:
    """Read each line of a file or directory into `value`. An invalid line fails the job, reporting its file path.

    Lines end in LF, CRLF or, except in UTF-16, a bare CR. With `keep_returns`, only LF ends a line and every CR is
    preserved. In UTF-16, a byte order mark is stripped from the start of any line to handle concatenated files.
    """
    codec_name = _normalize_encoding_name(encoding)
    line_sep = "\n" if keep_returns or codec_name in UTF_16 else None
    lines_df = spark.read.option("encoding", UTF_16.get(codec_name, UTF_8)).text(
        literal_path(path), lineSep=line_sep
    )

    value = F.col("value")
    if codec_name == UTF_8:
        text, is_valid = value, F.is_valid_utf8(value)
    elif codec_name in UTF_16:
        text, is_valid = _decode_utf_16(
            value.cast("binary"), UTF_16[codec_name], keep_returns
        )
    else:
        text, is_valid = _decode_code_page(
            value.cast("binary"), _build_decoding_table(codec_name)
        )
    error_message = F.concat(
        "_metadata.file_path", F.lit(f" is not {codec_name} text; name its encoding")
    )
    return lines_df.withColumn(
        "value", F.when(is_valid, text).otherwise(F.raise_error(error_message))
    )


def _normalize_encoding_name(encoding: str) -> str:
    try:
        return codecs.lookup(encoding).name.removesuffix("-sig")
    except LookupError:
        raise ValueError(f"{encoding!r} is no known encoding") from None


def _build_decoding_table(codec_name: str) -> str:
    """Return the code page's 256 characters, indexed by byte value."""
    characters = [
        codecs.getincrementaldecoder(codec_name)("replace").decode(bytes([byte]))
        for byte in range(256)
    ]
    if any(len(character) != 1 for character in characters) or characters[:128] != list(
        LATIN_1[:128]
    ):
        raise ValueError(
            f"{codec_name} cannot be read: only UTF-8, UTF-16 and one-byte extensions of ASCII can"
        )
    return "".join(characters)


def _decode_code_page(line: Column, decoding_table: str) -> tuple[Column, Column]:
    """Return the decoded text and a validity flag. Spark only decodes Latin-1, so differing bytes are translated."""
    as_latin_1 = F.decode(line, "ISO-8859-1")
    translations = {
        latin: target
        for latin, target in zip(LATIN_1, decoding_table)
        if latin != target
    }
    text = F.translate(
        as_latin_1, "".join(translations), "".join(translations.values())
    )
    is_ascii = F.octet_length(as_latin_1) == F.length(line)
    return F.when(is_ascii, line.cast("string")).otherwise(
        text
    ), is_ascii | ~text.contains(REPLACEMENT_CHAR)


def _decode_utf_16(
    line: Column, charset: str, keep_returns: bool
) -> tuple[Column, Column]:
    """Return the decoded text and a validity flag. The wrong byte order gives an odd length or a leading U+FFFE."""
    text = F.decode(line, charset)
    is_valid = F.when(F.length(line) % 2 == 0, ~text.startswith("\ufffe"))
    return (
        F.regexp_replace(text, r"\A\ufeff" if keep_returns else r"\A\ufeff|\r\z", ""),
        is_valid,
    )
