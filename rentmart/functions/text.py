"""Normalisation of names and codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    rlike,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

_WORD_WITH_SEPARATORS_PATTERN = r"(?=[\s\S])[\p{L}\p{N}]*+[^\p{L}\p{N}]*+"

# Matches strings of only spaces and letters whose upper and lower case are both in Latin-1. Covers most names.
_SIMPLE_NAME_PATTERN = r"\A[ A-Za-zÀ-ÖØ-Þà-öø-þ]*+\z"


def _capitalise(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))


def title_case(text: Column | str) -> Column:
    """Capitalise each alphanumeric sequence: ``d'ouro-VELHO`` becomes ``D'Ouro-Velho``.

    Spark's ``initcap`` only splits words on spaces, so it is used as a fast path for names of letters and spaces.
    """
    words = regexp_extract_all(text, lit(_WORD_WITH_SEPARATORS_PATTERN), 0)
    capitalised = array_join(transform(words, _capitalise), "")
    return when(rlike(text, lit(_SIMPLE_NAME_PATTERN)), initcap(text)).otherwise(
        capitalised
    )


def normalise_code(text: Column | str) -> Column:
    """Trim and uppercase a code, such as a currency code."""
    return upper(trim(text))
