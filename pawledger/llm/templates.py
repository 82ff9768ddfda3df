"""Tokenize text into two forms: its words, and a *template* with a typed slot for each number, name and unit.

Case and punctuation are ignored. A multi-word span such as "Mary Ann" or "twenty-five" is a single slot, so the
template is unchanged when a value is replaced by one with more or fewer words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pawledger.llm.corpus import sanitize_text

NUMBER, UNIT, NAME = SLOTS = 1, 2, 3

# English number words, and units of currency, percentage, length, mass, volume, time and speed.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    $ € £ ¥ ₹ dollar dollars euro euros cent cents rupee rupees yen % percent ° degree degrees
    mm cm m km ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
    centimeter centimeters centimetre centimetres kilometer kilometers kilometre kilometres
    mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes
    ml l liter liters litre litres gallon gallons cup cups pint pints
    ms sec seconds min minute minutes h hr hour hours day days week weeks month months year years mph kph
""".split()

# Scripts written without spaces are tokenized as one word per character.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_LETTER_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]"
_DIGITS_PATTERN = r"\p{Nd}(?:[\p{Nd}.,]*\p{Nd})?"
_CAPITALISED_WORD_PATTERN = (
    rf"\p{{Lu}}(?={_LETTER_PATTERN}*?\p{{Ll}}){_LETTER_PATTERN}*+"
)
# A three-letter lookahead rejects most words before the full alternation is tried.
_NUMBER_WORD_PREFIX_PATTERN = "".join(
    f"[{''.join(sorted({word[i] for word in NUMBER_WORDS}))}]" for i in range(3)
)
_NUMERAL_PATTERN = rf"(?:{_DIGITS_PATTERN}|(?i:(?={_NUMBER_WORD_PREFIX_PATTERN})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER_PATTERN}))"
_TOKEN_ALTERNATIVES = [
    rf"{_NUMERAL_PATTERN}(?:[ /-]{_NUMERAL_PATTERN})*+",
    rf"[a-z]++{_LETTER_PATTERN}*+",
    rf"{_CAPITALISED_WORD_PATTERN}(?:[ -]{_CAPITALISED_WORD_PATTERN})*+",
    rf"{_LETTER_PATTERN}++",
    rf"[\p{{Sc}}%°{_CJK_RANGES}]",
]
# Spaces and a-z make up most text. Their fast paths avoid Unicode table lookups without changing the tokens.
_TOKEN_PATTERN = f"(?! )(?:{'|'.join(_TOKEN_ALTERNATIVES)})"


def extract_words_and_templates(df: DataFrame, id_col: Column) -> DataFrame:
    """Return each text's hashed ``words``, its ``template`` and the normalized text of each token (``folded``).

    ``spelled`` holds one template token per line, with spaces between the words of a multi-word token.
    """

    def encode_token(token: Column, normalized_token: Column) -> Column:
        starts_with_digit = ~token.between("A", "~") & token.rlike(r"^\p{Nd}")
        return (
            when(
                starts_with_digit
                | substring_index(normalized_token, " ", 1).isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(normalized_token.isin(UNIT_WORDS), UNIT)
            .when(
                (token != normalized_token)
                & token.rlike(rf"^{_CAPITALISED_WORD_PATTERN}"),
                NAME,
            )
            .otherwise(xxhash64(normalized_token))
        )

    def split_or_null(text: Column, separator: str) -> Column:
        return split(nullif(text, lit("")), separator)

    normalized_text = lower(array_join("pieces", "\n"))
    for old, new in {"ß": "ss", "-": " ", "/": " "}.items():
        normalized_text = replace(normalized_text, lit(old), lit(new))
    return (
        df.select(
            id_col,
            regexp_extract_all(sanitize_text(), lit(_TOKEN_PATTERN), 0).alias("pieces"),
        )
        .withColumn("spelled", normalized_text)
        .withColumns(
            {
                "folded": split_or_null(col("spelled"), "\n"),
                "spaced": replace("spelled", lit("\n"), lit(" ")),
            }
        )
        .withColumns(
            {
                "words": transform(
                    split_or_null(col("spaced"), " "), lambda word: xxhash64(word)
                ),
                "template": zip_with("pieces", "folded", encode_token),
            }
        )
        .drop("pieces", "spaced")
    )


def windows(tokenized_df: DataFrame) -> DataFrame:
    """Explode each row into sliding windows of ``width`` tokens, over the template if ``as_template``, else the words.

    Each window has its 1-based start position ``at``, its ``symbols`` and their ``hash``. Template windows also
    have ``values``, the normalized text of their tokens.
    """
    start = col("at")
    width = col("width")
    as_template = col("as_template")
    tokens = when(as_template, col("template")).otherwise(col("words"))
    starts = when(size(tokens) >= width, sequence(lit(1), size(tokens) - width + 1))
    window_cols = {
        "symbols": F.slice(tokens, start, width),
        "values": when(as_template, F.slice("folded", start, width)),
    }
    windows_df = tokenized_df.withColumn("at", explode(starts)).withColumns(window_cols)
    return windows_df.withColumn("hash", xxhash64(as_template, "symbols"))


def fillers() -> Column:
    """Hash a window's ``values``, stripping any trailing "s" so that "hour" and "hours" match.

    Only a small fraction of windows are ever compared, so apply this after filtering out the rest.
    """
    return transform("values", lambda value: xxhash64(rtrim(value, lit("s"))))


def first_words() -> Column:
    """Return the 1-based word position at which each template token starts, plus an end sentinel."""
    marked_words = split(
        concat(lit("\n"), replace("spelled", lit("\n"), lit(" \n")), lit(" \n")), " "
    )
    return array_compact(
        transform(
            marked_words, lambda word, index: when(word.startswith("\n"), index + 1)
        )
    )
