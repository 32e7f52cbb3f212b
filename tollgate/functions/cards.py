"""Card-number expressions built from Spark's own functions, so they run inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A card number's digits may be grouped with blanks or dashes.
SEPARATORS = "[ -]"
# Digit counts a card number may have.
MIN_DIGITS, MAX_DIGITS = 13, 19
# A run of digits in free text where single blanks or dashes may separate digits.
DIGIT_RUN = "[0-9](?:[ -]?[0-9])*+"
MASK = "******"


def normalized(number: Column) -> Column:
    """The number without blanks and dashes."""
    return F.regexp_replace(number, SEPARATORS, "")


def well_formed(digits: Column) -> Column:
    return digits.rlike(f"^[0-9]{{{MIN_DIGITS},{MAX_DIGITS}}}\\z")


def luhn_valid(digits: Column) -> Column:
    """Luhn check on a string of ASCII digits: every second digit from the right is doubled."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(
            i % 2 == 1,
            F.when(d.cast("int") * 2 > 9, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2),
        ).otherwise(d.cast("int")),
    )
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def card_issue(number: Column) -> Column:
    """missing, bad_format or bad_check_digit (first that applies), else NULL."""
    digits = normalized(number)
    return (
        F.when(number.isNull(), F.lit("missing"))
        .when(~well_formed(digits), F.lit("bad_format"))
        .when(~luhn_valid(digits), F.lit("bad_check_digit"))
    )


def _is_number(digits: Column) -> Column:
    return (F.length(digits) >= MIN_DIGITS) & (F.length(digits) <= MAX_DIGITS) & luhn_valid(digits)


def leaked_numbers(text: Column) -> Column:
    """Digit runs in ``text`` that have a card number's length and pass the Luhn check, as digits."""
    return F.filter(F.transform(F.regexp_extract_all(text, F.lit(DIGIT_RUN), 0), normalized), _is_number)


def redacted(text: Column) -> Column:
    """The text with the mask in place of each card number, separators between its digits included."""
    runs = F.transform(F.regexp_extract_all(text, F.lit(DIGIT_RUN), 0), lambda r: F.when(_is_number(normalized(r)), F.lit(MASK)).otherwise(r))
    between = F.split(text, DIGIT_RUN, -1)
    return F.array_join(F.zip_with(between, runs, lambda b, r: F.concat(b, F.coalesce(r, F.lit("")))), "")


def masked(value: Column, visible: Column) -> Column:
    """The value as text when ``visible``, otherwise the fixed mask (also for NULL values)."""
    return F.when(visible, value.cast("string")).otherwise(F.lit(MASK))
