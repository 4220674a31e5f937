"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only.

    Full Unicode lower-casing can change the length of a string (the dotted
    capital I becomes two code points), which would shift every position
    computed on the folded text. Folding ASCII keeps positions aligned with
    the original text.
    """
    return F.translate(text, _UPPER, _LOWER)


def first_position(text: Column, phrase: str) -> Column:
    """1-based code-point position of the first ASCII-case-insensitive
    occurrence of a lower-case phrase, 0 when absent."""
    return F.instr(ascii_lower(text), phrase)


def contains_ci(text: Column, phrase: str) -> Column:
    """Whether text holds the lower-case phrase, ignoring ASCII case."""
    return first_position(text, phrase) > 0


def cut(text: Column, start: Column, end: Column | None = None) -> Column:
    """Characters start .. end-1 (1-based), or start to the end of text,
    trimmed of leading and trailing U+0020 spaces (newlines stay)."""
    if end is None:
        piece = F.substring(text, start, F.lit(2147483647))
    else:
        piece = F.substring(text, start, end - start)
    return F.trim(piece)


def code_points(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)


def ratio_half_up(num: Column, den: Column, decimals: int) -> Column:
    """num / den rounded half up to `decimals`, computed in exact integer
    arithmetic and returned as a double (NULL when den is 0).

    Rounding a double directly can go the wrong way on values such as 1.005,
    whose binary form lies just below the decimal one.
    """
    scale = 10**decimals
    a = num.cast("long") * (2 * scale) + den.cast("long")
    b = den.cast("long") * 2
    floor_div = (a - F.pmod(a, b)) / b
    return F.when(den != 0, floor_div / F.lit(float(scale)))


def int_half_up(num: Column, den: int | Column) -> Column:
    """num / den rounded half up to a whole number, as a long."""
    den_col = den if isinstance(den, Column) else F.lit(den)
    a = num.cast("long") * 2 + den_col.cast("long")
    b = den_col.cast("long") * 2
    return ((a - F.pmod(a, b)) / b).cast("long")


def is_batch_file(file_name: Column) -> Column:
    from eligo.spec import BATCH_FILE_REGEX

    return file_name.rlike(BATCH_FILE_REGEX)


def batch_time(stamp: Column) -> Column:
    """A batch stamp read as a timestamp without time zone."""
    from eligo.spec import BATCH_STAMP_FORMAT

    return F.try_to_timestamp(stamp, F.lit(BATCH_STAMP_FORMAT)).cast("timestamp_ntz")


def at_time(time: datetime) -> Column:
    """A run time as a timestamp without time zone. It travels as text: a
    datetime literal would be shifted by the machine's own time zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def seeded_md5(seed: str, key: Column) -> Column:
    """Lower-case hex MD5 of seed + key: a reproducible, partition-independent
    pseudo-random order."""
    return F.md5(F.concat(F.lit(seed), key))


def tolerant_equal(a: Column, b: Column, tol: float | None) -> Column:
    """Both NULL, or both present and equal; with a tolerance, numbers also
    match when abs(a - b) < tol. Never NULL."""
    exact = a.eqNullSafe(b)
    if tol is None:
        return exact
    close = F.coalesce(F.abs(a - b) < F.lit(tol), F.lit(False))
    return exact | close


def mmol_to_percent(mmol: Column) -> Column:
    """HbA1c in mmol/mol (IFCC) as percent (NGSP), 1 decimal, by the
    published master equation percent = 0.09148 * mmol/mol + 2.152."""
    return F.round(mmol * F.lit(0.09148) + F.lit(2.152), 1)


def age_in_years(text: Column) -> Column:
    """An age such as "18 Years" or "6 months" in years; other text gives NULL."""
    pattern = r"(?i)\A([0-9]+) (year|month|week|day)s?\z"
    number, unit = F.regexp_extract(text, pattern, 1).try_cast("double"), F.lower(F.regexp_extract(text, pattern, 2))
    return F.when(unit == "year", number).when(unit == "month", number / 12).when(unit == "week", number * 7 / 365.25).when(unit == "day", number / 365.25)


def partial_date(text: Column) -> Column:
    """A date written yyyy-MM-dd, or yyyy-MM for the first of that month; other
    text and impossible dates give NULL."""
    day = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), F.concat(text, F.lit("-01"))).when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)
    return day.try_cast("date")
