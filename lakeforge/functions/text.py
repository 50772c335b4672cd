"""Text helpers as built-in expressions: names, e-mail domains, masks and corpus patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail rule of the customer change feed, matched against the whole value as stored.
EMAIL_PATTERN = r"^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$"

# Accented letters counted in the text corpus, lower and upper case.
ACCENTED_LETTERS = "áéíóúãõçÁÉÍÓÚÃÕÇ"
# A word: a maximal run of Unicode letters, digits or underscore.
WORD_PATTERN = r"(?U)\w+"


def full_name(forename: Column, surname: Column) -> Column:
    """'forename surname'; NULL when either part is NULL (concat, not concat_ws)."""
    return F.concat(forename, F.lit(" "), surname)


def after_first(text: Column, sep: str) -> Column:
    """Everything after the first occurrence of ``sep``; NULL when absent."""
    pos = F.instr(text, sep)
    return F.when(pos > 0, F.substring(text, pos + F.lit(len(sep)), F.lit(2**31 - 1)))


def email_domain(email: Column) -> Column:
    """Text after the first '@', trimmed and lower-cased; NULL when there is no '@'."""
    return F.lower(F.trim(after_first(email, "@")))


def normalize_email(email: Column) -> Column:
    return F.lower(F.trim(email))


def mask_keep_tail(text: Column, keep: int = 2) -> Column:
    """'*' for every character but the last ``keep``; short values unchanged, NULL stays NULL."""
    n = F.char_length(text)
    return F.when(n <= keep, text).otherwise(
        F.concat(F.repeat(F.lit("*"), n - keep), F.substring(text, -keep, keep))
    )


def mask_fixed_tail(text: Column, keep: int = 2, stars: int = 6) -> Column:
    """A fixed run of ``stars`` '*' and the last ``keep`` characters; short values unchanged."""
    n = F.char_length(text)
    return F.when(n <= keep, text).otherwise(F.concat(F.lit("*" * stars), F.substring(text, -keep, keep)))


def title_case(text: Column) -> Column:
    """Surrounding white space removed, first letter of each word upper-case, the rest lower-case."""
    return F.initcap(F.trim(text))


def count_char(text: Column, ch: str) -> Column:
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(ch), F.lit("")))).cast("int")


def count_any_of(text: Column, chars: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, chars, ""))).cast("int")


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("int")
