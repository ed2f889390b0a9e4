"""Entity types for PII and secrets, with their detection, normalisation and surrogate generation rules.

Everything here is a Spark expression. An entity's *identity* is its canonical form, independent of formatting: for
example, the digits of a phone number or a lowercased email address. One surrogate is generated per identity and then
formatted to match each mention.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    initcap,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sequence,
    split,
    str_to_map,
    substr,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Ana Anna Camille Carmen Claire Elizabeth Emily Emma Fernanda Helga Isabel Jane "
    "Jennifer Julia Laura Linda Maria Marie Mary Olivia Patricia Sarah Sophie Susan Ursula",
    (
        "Latin",
        "male",
    ): "Antonio Carlos Charles Daniel David François George Hans James Javier João John Jorge José "
    "Juan Klaus Luis Michael Paul Pedro Peter Pierre Richard Robert Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
}

# Titles and phrases that precede a name, name particles, and street suffixes.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
INTRODUCTIONS = (
    "my name is",
    "mein Name ist",
    "je m'appelle",
    "me llamo",
    "meu nome é",
    "меня зовут",
)
PARTICLES = (
    "bin",
    "da",
    "de",
    "del",
    "den",
    "der",
    "di",
    "do",
    "dos",
    "du",
    "la",
    "le",
    "van",
    "von",
)
STREET_TYPES = (
    "Avenue",
    "Ave",
    "Boulevard",
    "Blvd",
    "Drive",
    "Lane",
    "Road",
    "Rd",
    "Street",
    "St",
)

# Components of synthetic surnames, by script: consonants, vowels, masculine suffixes and feminine suffixes.
SURNAME_PARTS = {
    "Latin": (
        "bdfgklmnprstv",
        "aeiou",
        ("ley", "son", "man", "ton", "rez", "lli"),
        ("ra", "na", "va", "ska"),
    ),
    "Cyrillic": (
        "бвгдзклмнпрст",
        "аеиоу",
        ("нов", "рев", "лин", "вский"),
        ("нова", "рева", "лина", "вская"),
    ),
    "Greek": (
        "βγδζκλμνπρστ",
        "αειο",
        ("πουλος", "δάκης", "νίδης"),
        ("πούλου", "δάκη", "νίδου"),
    ),
}
FEMININE_SUFFIX_PATTERN = "(a|а|я|ου|η)$"

ALPHABETS = {
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшыэюя",
    "Greek": "αβγδεζηθικλμνξοπρστυφχψω",
}

BEFORE = r"(?<![\p{L}\p{N}])"
AFTER = r"(?![\p{L}\p{N}])"
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}\p{L}{0,40}"
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
COUNTRY_CODE_PATTERN = r"(?:\+\d{1,3}[ .-]|\+\d{1,3}(?=\()|\+\d|1[ .-])"
KEY_PREFIX_PATTERN = r"(?:AKIA|ASIA|AIza|gh[pousr]_|sk-|[sp]k_live_|xox[abprs]-)"
MIN_KEY_LETTERS = 20
SECRET_NAME_PATTERN = (
    r"(?i:api[_-]?key|access[_-]?key|token|secret|password|passwd|pwd)"
)
SECRET_LABEL_PATTERN = (
    SECRET_NAME_PATTERN + r"""["']? {0,3}(?:=|:(?= ?\S{0,64}["'\d])) {0,3}["']?"""
)
JWT_PATTERN = r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}[A-Za-z0-9]"
URL_SCHEME_PATTERN = r"[a-z]{2,12}+://"
BEARER = "Bearer "
PRIVATE_KEY_HEADING = "BEGIN [A-Z ]{0,16}PRIVATE KEY-----"
IPV6_GROUP_PATTERN = r"\p{XDigit}{1,4}+"

# Match compressed addresses only in the global and local ranges, since `add::face` is more likely source code.
COMPRESSED_IPV6_PATTERN = rf"(?i:[23]\p{{XDigit}}{{3}}|f[c-e]\p{{XDigit}}\d)(?::{IPV6_GROUP_PATTERN}){{0,5}}:(?::{IPV6_GROUP_PATTERN}){{1,6}}"


def _choose_by_hash(options: Sequence[str], *seed: Column) -> Column:
    return get(
        split(lit(" ".join(options)), " "),
        pmod(xxhash64(*seed), lit(len(options))).cast("int"),
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, r"\D", "")


def _scramble(
    text: Column, seed: Column, latin_alphabet: str = string.ascii_lowercase
) -> Column:
    """Replace each digit with a pseudorandom digit, and each letter with one of the same script and case."""

    def replace_char(char: Column, pos: Column) -> Column:
        script_cases = (
            when(
                char.rlike(rf"\p{{Is{script}}}"),
                _choose_by_hash(ALPHABETS[script], seed, pos),
            )
            for script in ALPHABETS
        )
        letter = coalesce(*script_cases, _choose_by_hash(latin_alphabet, seed, pos))
        return (
            when(char.rlike(r"\p{N}"), _choose_by_hash(string.digits, seed, pos))
            .when(char.rlike(r"\p{Lu}"), upper(letter))
            .when(char.rlike(r"\p{L}"), letter)
            .otherwise(char)
        )

    return array_join(transform(_split_characters(text), replace_char), "")


def _generate_digits(identity: Column, seed: Column, extra: Column) -> Column:
    positions = sequence(lit(1), length(identity) + extra)
    return array_join(
        transform(positions, lambda pos: _choose_by_hash(string.digits, seed, pos)), ""
    )


def _luhn_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for the digit string ``payload``."""
    weighted = transform(
        _split_characters(reverse(payload)),
        lambda digit, pos: digit.cast("int") * (2 - pos % 2),
    )
    total = aggregate(
        weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
    )
    return pmod(-total, lit(10)).cast("string")


def _passes_luhn_check(mention: Column) -> Column:
    return mention.endswith(_luhn_digit(regexp_replace(mention, r"\D|\d$", "")))


def _generate_card_number(identity: Column, seed: Column, extra: Column) -> Column:
    """Generate a card number with the same network and length, and a valid check digit."""
    payload = concat(
        F.left(identity, lit(1)), _generate_digits(identity, seed, extra - 2)
    )
    return concat(payload, _luhn_digit(payload))


def _generate_iban(identity: Column, seed: Column, extra: Column) -> Column:
    """Generate an IBAN with the same country, bank code letters and length, and valid check digits."""
    country = F.left(identity, lit(2))
    account = substr(identity, lit(5))
    account = _replace_digits(
        account, _generate_digits(_extract_digits(account), seed, extra)
    )
    values = transform(
        _split_characters(concat(account, country, lit("00"))),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    remainder = aggregate(
        values, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_email(identity: Column, seed: Column, extra: Column) -> Column:
    prefix = regexp_replace(identity, r"\.[^.]*$", "")
    tld = regexp_extract(identity, r"\.[^.]*$", 0)
    return concat(_scramble(concat(repeat(lit("a"), extra), prefix), seed), tld)


def _generate_ip_address(identity: Column, seed: Column, extra: Column) -> Column:
    octets = (pmod(xxhash64(seed, lit(pos)), 223 * (1 + extra)) + 1 for pos in range(4))
    return concat_ws(".", *octets)


def _generate_secret(identity: Column, seed: Column, extra: Column) -> Column:
    padded = concat(identity, repeat(lit("0"), extra))
    is_hexadecimal = identity.rlike(r"^[\p{XDigit}:]+$")
    return when(is_hexadecimal, _scramble(padded, seed, "abcdef")).otherwise(
        _scramble(padded, seed)
    )


def _generate_surname(identity: Column, seed: Column, extra: Column) -> Column:
    def build_surname(
        consonants: str, vowels: str, masculine: Sequence[str], feminine: Sequence[str]
    ) -> Column:
        syllables = [consonant + vowel for consonant in consonants for vowel in vowels]
        stem = transform(
            sequence(lit(1), 2 + extra),
            lambda pos: _choose_by_hash(syllables, seed, pos),
        )
        suffix = when(
            identity.rlike(FEMININE_SUFFIX_PATTERN), _choose_by_hash(feminine, seed)
        ).otherwise(_choose_by_hash(masculine, seed))
        return concat(array_join(stem, ""), suffix)

    script_cases = (
        when(identity.rlike(rf"^\p{{Is{script}}}"), build_surname(*parts))
        for script, parts in SURNAME_PARTS.items()
    )
    return initcap(coalesce(*script_cases, build_surname(*SURNAME_PARTS["Latin"])))


def _generate_street_address(identity: Column, seed: Column, extra: Column) -> Column:
    """Generate an address with a same-length house number, a synthetic street name and the original street type."""
    trailing_digits = _scramble(regexp_extract(identity, r"^\d(\d*)", 1), seed)
    house_number = concat(_choose_by_hash(string.digits[1:], seed), trailing_digits)
    return concat_ws(
        " ",
        house_number,
        _generate_surname(identity, seed, extra),
        substring_index(identity, " ", -1),
    )


def _replace_digits(written: Column, digits: Column) -> Column:
    """Replace the digits in ``written`` with ``digits``, preserving its formatting."""
    return interleave(split(written, r"\d"), _split_characters(digits))


def _match_case(written: Column, surrogate: Column) -> Column:
    return when(written == upper(written), upper(surrogate)).otherwise(surrogate)


@dataclass(frozen=True)
class EntityType:
    """Detection and pseudonymisation rules for one entity type.

    A mention must match ``pattern`` and pass ``is_valid``. Any prefix matching ``label`` is not sensitive and is kept.
    ``identify`` normalises the rest to its identity. ``invent(identity, seed, extra)`` generates a surrogate identity,
    with ``extra`` enlarging the value space, and ``write(rest, surrogate)`` formats it to match the mention.
    """

    name: str
    pattern: str
    invent: Callable[[Column, Column, Column], Column] | None
    identify: Callable[[Column], Column] = lambda written: written
    write: Callable[[Column, Column], Column] = lambda written, surrogate: surrogate
    label: str = ""
    is_valid: Callable[[Column], Column] = isnotnull


def _numeric_entity_type(
    name: str,
    pattern: str,
    generate_fn: Callable[..., Column] = _generate_digits,
    **options: Any,
) -> EntityType:
    return EntityType(
        name, pattern, generate_fn, _extract_digits, _replace_digits, **options
    )


REGEX_ENTITY_TYPES = (
    EntityType(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        _generate_email,
        lower,
        _match_case,
    ),
    _numeric_entity_type(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _generate_card_number,
        is_valid=_passes_luhn_check,
    ),
    EntityType(
        "ip_address",
        rf"(?<!\d\.)(?:{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}(?!\.\d)",
        _generate_ip_address,
    ),
    _numeric_entity_type("national_id", r"\d{3}-\d\d-\d{4}|\d{3}\.\d{3}\.\d{3}-\d\d"),
    _numeric_entity_type(
        "phone",
        rf"{COUNTRY_CODE_PATTERN}?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}|\+\d(?:[ .()-]{{0,2}}\d){{7,14}}",
        label=COUNTRY_CODE_PATTERN,
    ),
    EntityType(
        "bank_account",
        r"[A-Z]{2}\d\d(?: ?[A-Z]{4})?(?: ?\d{4}){3,7}(?: ?\d{1,3})?",
        _generate_iban,
        lambda written: replace(written, lit(" ")),
        lambda written, surrogate: _replace_digits(written, _extract_digits(surrogate)),
    ),
    EntityType(
        "ipv6_address",
        rf"(?:{IPV6_GROUP_PATTERN}:){{7}}{IPV6_GROUP_PATTERN}|{COMPRESSED_IPV6_PATTERN}",
        _generate_secret,
        lower,
        _match_case,
    ),
    EntityType(
        "mac_address",
        r"(?:\p{XDigit}{2}:){5}\p{XDigit}{2}",
        _generate_secret,
        lower,
        _match_case,
    ),
    EntityType(
        "street_address",
        rf"\d{{1,5}}+ (?:{CAPITALISED_WORD_PATTERN} ){{1,3}}(?:{'|'.join(STREET_TYPES)})",
        _generate_street_address,
    ),
    EntityType(
        "login",
        rf"{URL_SCHEME_PATTERN}[^\s:/@]{{1,64}}+:[^\s/@]{{1,128}}+@[\p{{L}}\p{{N}}.-]*[\p{{L}}\p{{N}}]",
        _generate_secret,
        label=URL_SCHEME_PATTERN,
    ),
    EntityType(
        "secret",
        "|".join(
            (
                rf"{KEY_PREFIX_PATTERN}[\w-]{{15,}}[A-Za-z0-9]",
                rf"""{SECRET_LABEL_PATTERN}[^\s"']{{5,}}[\p{{L}}\p{{N}}]""",
                JWT_PATTERN,
                rf"{BEARER}[\w.~+/-]{{19,}}[A-Za-z0-9]",
                rf"{PRIVATE_KEY_HEADING}[\w+/\r\n]{{19,}}[A-Za-z0-9]",
            )
        ),
        _generate_secret,
        label=f"(?:{SECRET_LABEL_PATTERN}|{BEARER}|{PRIVATE_KEY_HEADING})?(?:(?:{KEY_PREFIX_PATTERN}|eyJ)(?=.{{8}}))?",
    ),
)
GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
GIVEN_NAME = EntityType(
    "given_name",
    f"{GIVEN_NAME_PATTERN}|{GIVEN_NAME_PATTERN.upper()}",
    None,
    initcap,
    _match_case,
)
SURNAME = EntityType("surname", ".*", _generate_surname, initcap, _match_case)
ENTITY_TYPES = (*REGEX_ENTITY_TYPES, GIVEN_NAME, SURNAME)


def extract_name_parts(text: Column) -> Column:
    """Extract the words of each personal name in ``text``, in both original case and uppercase.

    A name is up to three capitalised words after a title or an introduction, or a known given name plus up to three
    more. Initials and particles, as in ``John F. van der Berg`` or ``O'Brien``, are matched but not returned.
    """
    connector = rf"(?:\p{{Lu}}\. ?|(?:{'|'.join(PARTICLES)}) |[DOd]['’])"
    word = rf"{connector}{{0,3}}{CAPITALISED_WORD_PATTERN}(?:-{CAPITALISED_WORD_PATTERN})?{AFTER}"
    title = rf"(?:{'|'.join(TITLES)})\.? "
    introduction = "|".join(
        f"[{phrase[0]}{phrase[0].upper()}]{phrase[1:]} " for phrase in INTRODUCTIONS
    )
    first_letters = "".join(sorted({phrase[0] for phrase in INTRODUCTIONS}))
    prefix = rf"(?:{introduction})(?!{title})|(?:{title}){{1,3}}|(?=(?:{GIVEN_NAME_PATTERN}) {word})"
    name = rf"(?:(?:{GIVEN_NAME_PATTERN}) )?{word}(?: (?!{title}){word}){{0,2}}"
    names = regexp_extract_all(
        text, lit(rf"(?=[\p{{Lu}}{first_letters}]){BEFORE}(?:{prefix})({name})"), 1
    )
    name_parts = array_except(
        regexp_extract_all(array_join(names, " "), lit(CAPITALISED_WORD_PATTERN), 0),
        lit(list(TITLES)),
    )
    return flatten(transform(name_parts, lambda part: array(part, upper(part))))


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches every pattern-based entity type and any whole-word occurrence of ``names``."""
    # Most words are letters followed by a space and too short for a key. Skipping them is faster than trying each type.
    plain_word = rf"(?!{BEARER}|{PRIVATE_KEY_HEADING})\p{{L}}{{1,{MIN_KEY_LETTERS - 1}}}+,? [^ =:]"
    entity_pattern = f"(?!{plain_word})(?:{'|'.join(entity_type.pattern for entity_type in REGEX_ENTITY_TYPES)})"
    return concat(
        lit(f"{BEFORE}(?:"),
        concat_ws("|", lit(entity_pattern), names),
        lit(f"){AFTER}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return the name of the first entity type that fully matches ``mention``, or null if its validation fails."""
    type_name = lit(None)
    for entity_type in reversed(ENTITY_TYPES):
        matches = mention.rlike(rf"(?s)\A(?:{entity_type.pattern})\z")
        type_name = when(
            matches, when(entity_type.is_valid(mention), entity_type.name)
        ).otherwise(type_name)
    return type_name


def dispatch_by_entity_type(build_expr: Callable[[EntityType], Column]) -> Column:
    """For each row, select the ``build_expr`` result for the entity type named in its ``kind`` column."""
    return coalesce(
        *(
            when(col("kind") == entity_type.name, build_expr(entity_type))
            for entity_type in ENTITY_TYPES
        )
    )


def given_name_surrogate(name: Column, secret: str) -> Column:
    """Map given names one-to-one to others of the same script and gender, by a cyclic permutation keyed by ``secret``."""
    originals, surrogates = [], []
    for names in GIVEN_NAMES.values():
        shuffled_names = sorted(
            names.split(),
            key=lambda given_name: hashlib.sha256(
                (secret + given_name).encode()
            ).digest(),
        )
        originals += shuffled_names
        surrogates += shuffled_names[1:] + shuffled_names[:1]
    return try_element_at(
        str_to_map(lit(",".join(map(":".join, zip(originals, surrogates))))), name
    )


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two arrays into one string, starting with ``left``."""
    return array_join(zip_with(left, right, lambda x, y: concat_ws("", x, y)), "")
