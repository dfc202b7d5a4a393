"""Fund name and report month from a report file's name.

Report files carry neither the fund nor the month inside them; both are read
from the file name.  The rules, applied as column expressions to a table of
file names:

* base: the name without its last '.'-extension;
* date token: the first match of the first shape that matches -- 4-2-2 digits,
  then 2-2-4 digits (groups joined by '-' or '_'), then 8 digits;
* month: the token with '_' read as '-', tried as day-month-year,
  month-day-year, year-month-day, then compact year-month-day; the first valid
  calendar date gives 'YYYY-MM';
* fund name: the base with the token's first occurrence blanked, separators
  collapsed, filler words and noise tokens removed, then title-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import col_of

# Date shapes searched in order: 2023-02-28, 28-02-2023 (either separator), 20230228.
DATE_SHAPES = [r"\d{4}[-_]\d{2}[-_]\d{2}", r"\d{2}[-_]\d{2}[-_]\d{4}", r"\d{8}"]

# Date formats tried in order on the token once '_' is read as '-'.
DATE_FORMATS = ["dd-MM-yyyy", "MM-dd-yyyy", "yyyy-MM-dd", "yyyyMMdd"]

# Words removed anywhere in the name, as whole words in any case.
FILLER_WORDS = ["breakdown", "details", "securities", "report"]

# Tokens dropped from the name in any case.
NOISE_TOKENS = ["fund", "report", "rpt", "tt", "monthly", "mend", "of", "the", "reportof"]

_SEPARATORS = r"(?U)[._\-\s]+"


def base_name(file_name: str | Column) -> Column:
    """The file name without its last extension; a leading dot is not one."""
    name = col_of(file_name)
    with_extension = r"^(.*?[^.].*)\.[^.]*$"
    return F.when(name.rlike(with_extension), F.regexp_extract(name, with_extension, 1)).otherwise(name)


def date_token(base: Column) -> Column:
    return F.coalesce(*[F.regexp_substr(base, F.lit(shape)) for shape in DATE_SHAPES])


def month_of_token(token: Column) -> Column:
    """'YYYY-MM' of the first format giving a valid date, else NULL."""
    dashed = F.replace(token, F.lit("_"), F.lit("-"))
    parsed = F.coalesce(*[F.try_to_date(dashed, fmt) for fmt in DATE_FORMATS])
    return F.date_format(parsed, "yyyy-MM")


def _keep_name_tokens(tokens: Column) -> Column:
    noise = F.array(*[F.lit(w) for w in NOISE_TOKENS])
    return F.filter(
        tokens,
        lambda t: t.rlike("[A-Za-z]") & ~F.array_contains(noise, F.lower(t)),
    )


def title_case_chars(chars: Column) -> Column:
    """Join an array of characters, upper-casing each letter that starts the text or follows a
    non-letter and lower-casing every other letter ("o'neil a+b" becomes "O'Neil A+B").

    A fold carries whether the previous character was a letter, so the array is read once.
    """
    start = F.struct(F.lit(False).alias("after_letter"), F.lit("").alias("text"))
    folded = F.aggregate(
        chars,
        start,
        lambda acc, c: F.struct(
            c.rlike(r"^\p{L}$").alias("after_letter"),
            F.concat(acc["text"], F.when(acc["after_letter"], F.lower(c)).otherwise(F.upper(c))).alias("text"),
        ),
    )
    return folded["text"]


def _first_non_empty(first: Column, second: Column) -> Column:
    """``first`` unless it is empty, else ``second``; each array is referred to once."""
    return F.aggregate(
        F.array(first, second),
        F.array().cast("array<string>"),
        lambda acc, x: F.when(F.size(acc) > 0, acc).otherwise(x),
    )


_TEMPORARY = ["_fn_base", "_fn_token", "_fn_candidate", "_fn_first", "_fn_second", "_fn_tokens", "_fn_chars"]


def with_file_name_parts(df: DataFrame, file_name: str = "file_name") -> DataFrame:
    """Add ``date_token``, ``month`` ('YYYY-MM' or NULL) and ``fund_name`` parsed from a file-name column.

    Each stage is its own projection and refers to the previous stage's
    column once, so even when the optimizer inlines the stages (to push a
    filter down, say) the expression grows linearly, not exponentially.
    """
    filler = "(?iU)\\b(" + "|".join(FILLER_WORDS) + ")\\b"
    base = F.col("_fn_base")
    token = F.col("_fn_token")
    candidate = F.col("_fn_candidate")
    staged = (
        df.withColumn("_fn_base", base_name(F.col(file_name)))
        .withColumn("_fn_token", date_token(base))
        .withColumn("date_token", token)
        .withColumn("month", month_of_token(token))
        .withColumn("_fn_candidate", F.coalesce(F.array_join(F.split(base, token, 2), " "), base))
        .withColumn(
            "_fn_first",
            _keep_name_tokens(
                F.split(
                    F.trim(F.regexp_replace(F.trim(F.regexp_replace(candidate, _SEPARATORS, " ")), filler, " ")),
                    " +",
                    -1,
                )
            ),
        )
        .withColumn("_fn_second", _keep_name_tokens(F.split(candidate, _SEPARATORS, -1)))
        .withColumn("_fn_tokens", _first_non_empty(F.col("_fn_first"), F.col("_fn_second")))
        .withColumn("_fn_chars", F.split(F.array_join("_fn_tokens", " "), "", -1))
        .withColumn("fund_name", F.coalesce(F.nullif(title_case_chars(F.col("_fn_chars")), F.lit("")),
                                            F.lit("Unknown")))
    )
    return staged.drop(*_TEMPORARY)
