"""SQL expressions for detecting PII and generating a surrogate for each kind of value.

The expressions read the columns ``mention`` (the matched text), ``kind``, ``value`` (the normalized
mention), ``seed`` (a keyed hash of the value), ``attempt`` and ``surrogate``. Name expressions also
read ``person`` (a full or titled name) and ``titled`` (female minus male title count).
"""

from collections.abc import Iterable, Sequence

from tillflow.llm.runtime import let, quoted

# Common given names by script, as (female, male). Used both for detection and as surrogates.
GIVEN_NAMES = {
    "Latin": (
        "Alice Anna Camille Carmen Claire Elena Emily Emma Hannah Isabel Jane Julia Laura Lucia"
        " Maria Marie Mary Olivia Sarah Sophie",
        "Carlos Daniel David Hans James Javier John Juan Klaus Louis Lukas Michael Miguel Paul"
        " Peter Pierre Robert Stefan Thomas William",
    ),
    "Cyrillic": (
        "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ),
    "Greek": (
        "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
        "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
    ),
}

# Synthetic names are consonant-vowel syllables plus a suffix. Each script lists its consonants,
# vowels, (female, male) family name suffixes and (female, male) given name suffixes.
_NAME_PARTS = {
    "Latin": ("bcdfghklmnprstvw", "aeiou", ("ton", "ton"), ("na", "rd")),
    "Cyrillic": ("бвгдзклмнпрстфхч", "аеиоу", ("нова", "нов"), ("на", "р")),
    "Greek": ("βγδζθκλμνπρστφχ", "αειοω", ("νίδου", "νίδης"), ("να", "νος")),
}

# Common Chinese family names, gender-neutral given name characters, and honorifics.
_HAN_FAMILY = (
    "王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫马馬朱胡郭何林罗郑梁谢宋唐韩冯邓曹彭"
)
_HAN_GIVEN = "安晨华佳嘉晶乐明宁平青秋瑞思文晓欣阳宇雨远云子"
_HAN_TITLES = "先生|女士|小姐|太太|博士|教授"

_FEMALE_ENDING = "[ая]$|[ουηαάή]$"
_FEMALE_GIVEN_ENDING = "a$|[ая]$|[ηαάή]$"

# Each character is replaced with one from the same alphabet; other letters fall back to Latin.
_DIGITS = "0123456789"
_LATIN = "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = {
    "[0-9]": _DIGITS,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林",
    r"\p{L}": _LATIN,
}

_FEMALE_TITLES = "Mrs|MRS|Ms|Miss|Frau|Mme|Mlle|Sra|г-жа"
_MALE_TITLES = "Mr|MR|Herr|Sr|г-н"
_TITLES = f"{_FEMALE_TITLES}|{_MALE_TITLES}|Dr|Prof"
_STREET_KINDS = "Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd|Blvd"
_TOKEN_PREFIXES = "AKIA|gh[pousr]_|sk-|xox[abp]-"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]{1,4}"
# A name may contain an apostrophe or an inner capital, be all uppercase, or be hyphenated.
_NAME_SEGMENT = (
    r"(?:\p{Lu}['’])?\p{Lu}(?:\p{Ll}{1,40}(?:\p{Lu}\p{Ll}{1,40})?|\p{Lu}{1,40})"
)
_NAME = f"{_NAME_SEGMENT}(?:-{_NAME_SEGMENT})?"
_HAN_NAME = rf"[{_HAN_FAMILY}]\p{{IsHan}}{{0,2}}?(?={_HAN_TITLES})"
_BEFORE = r"(?<![\p{L}\p{N}])"
_AFTER = r"(?![\p{L}\p{N}])"

# If several patterns match at the same position, the first takes precedence.
IDENTIFIERS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "ipv6": rf"(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
    "street": rf"\d{{1,5}} (?:{_NAME} ){{1,3}}(?:{_STREET_KINDS})",
}
_SECRET = (
    rf"(?:{_TOKEN_PREFIXES})[\w-]{{16,}}+|(?=[\w+/=-]{{8}})"
    r"""(?<=(?i:token|secret|password|passwd|key)["']? {0,2}[=:] {0,2}["']?)"""
    r"""(?:(?<=["'])|(?=[\w+/=-]*\d))[\w+/=-]++"""
)


def _sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(map(quoted, items))})"


def _get_given_names(*genders: int) -> list[str]:
    return [
        name
        for by_gender in GIVEN_NAMES.values()
        for g in genders
        for name in by_gender[g].split()
    ]


# Prefilter: true for every text that contains a mention, and much cheaper than full detection.
MAY_CONTAIN_MENTIONS = "coalesce(text RLIKE {}, false)".format(
    quoted(
        rf"[0-9@=:]|\p{{L}} \p{{Lu}}|\. (?<=(?:{_TITLES})\. )|{_TOKEN_PREFIXES}|{_HAN_TITLES}"
    )
)

_TITLE = rf"(?:{_TITLES})\.? "
_WORD = rf"(?!(?:{_TITLES}){_AFTER}){_NAME}"
_PERSON = (
    rf"(?=\p{{Lu}}|г-){_BEFORE}(?:{_TITLE}(?:{_WORD} )?|(?iu:{'|'.join(_get_given_names(0, 1))}) )"
    rf"(?:{_WORD} )?{_WORD}{_AFTER}"
)
PERSONS = f"array_distinct(regexp_extract_all(text, {quoted(_PERSON)}, 0))"

# All capitalized bigrams, including overlapping ones. Corpus statistics decide which are names.
_WORD_PAIR = rf"(?=\p{{Lu}}){_BEFORE}(?=({_WORD} {_WORD}){_AFTER})"
WORD_PAIRS = f"""array_distinct(
    transform(regexp_extract_all(text, {quoted(_WORD_PAIR)}, 1), pair -> initcap(pair)))"""

# Names are normalized with initcap so that comparisons are case-insensitive.
WITHOUT_TITLE = f"initcap(regexp_replace(person, {quoted(f'^{_TITLE}')}, ''))"

# For each part of a ``person``: its value, whether another part follows, and the title's gender.
NAME_OCCURRENCES = let(
    f"split({WITHOUT_TITLE}, ' ')",
    "parts",
    f"""transform(parts, (part, i) -> struct(part AS value, i < size(parts) - 1 AS leading,
        CASE WHEN person RLIKE '^(?:{_FEMALE_TITLES})[.]? ' THEN 1
             WHEN person RLIKE '^(?:{_MALE_TITLES})[.]? ' THEN -1 ELSE 0 END AS titled))""",
)


def _build_pattern(*extra_patterns: str) -> str:
    alternatives = "|".join((*IDENTIFIERS.values(), f"({_SECRET})", *extra_patterns))
    return quoted(f"{_BEFORE}(?:{alternatives}){_AFTER}|{_HAN_NAME}")


def with_pattern(template: str) -> str:
    """Substitute the detection regex for each ``{0}`` in ``template``. Group 1 captures secrets.

    For texts with ``names``, the regex also matches every capitalized word so that a later
    standalone "Schmidt" is detected. A subsequent join determines which of those words are names.
    """
    return f"if(size(names) = 0, {template.format(_build_pattern())}, {template.format(_build_pattern(_WORD))})"


def _luhn_digit(payload: str) -> str:
    total = f"""aggregate(transform(split(reverse({payload}), ''), (digit, i) ->
        if(i % 2 = 0, 2 * int(digit) - if(digit > '4', 9, 0), int(digit))), 0, (a, b) -> a + b)"""
    return f"string(pmod(-{total}, 10))"


_SEPARATOR_PATTERN = "'[^A-Z0-9]'"
_STRIPPED_MENTION = f"regexp_replace(mention, {_SEPARATOR_PATTERN}, '')"

# A long number that fails the Luhn check is not a card number and gets a null kind.
_CHECKSUM_RULES = {
    "card": let(
        _STRIPPED_MENTION,
        "digits",
        f"right(digits, 1) = {_luhn_digit('left(digits, length(digits) - 1)')}",
    )
}
_IDENTIFIER_KINDS = " ".join(
    f"WHEN mention RLIKE {quoted(f'^(?:{pattern})$')}"
    f" THEN if({_CHECKSUM_RULES.get(kind, True)}, '{kind}', NULL)"
    for kind, pattern in IDENTIFIERS.items()
)
KIND = f"""CASE {_IDENTIFIER_KINDS}
    WHEN is_secret THEN 'secret'
    WHEN mention RLIKE '^[{_HAN_FAMILY}]' THEN 'full_name'
    WHEN is_name IS NULL THEN NULL
    WHEN array_contains({_sql_array(_get_given_names(0, 1))}, substring_index(word, '-', 1)) THEN 'given_name'
    ELSE 'family_name' END"""

_IS_NUMBER_KIND = "kind IN ('iban', 'card', 'ssn', 'phone')"
_IS_CASE_INSENSITIVE_KIND = "kind IN ('email', 'ipv6')"
_IS_NAME_KIND = "kind IN ('given_name', 'family_name')"

# North American phone numbers normalize to the same value with or without the country code.
VALUE = f"""CASE WHEN kind = 'phone' AND {_STRIPPED_MENTION} RLIKE '^1[0-9]{{10}}$' THEN right({_STRIPPED_MENTION}, 10)
    WHEN {_IS_NUMBER_KIND} THEN {_STRIPPED_MENTION} WHEN {_IS_CASE_INSENSITIVE_KIND} THEN lower(mention)
    WHEN {_IS_NAME_KIND} THEN word ELSE mention END"""


def _seeded_choice(options: Sequence[str], salt: str) -> str:
    return f"{_sql_array(options)}[pmod(xxhash64(seed, {salt}), {len(options)})]"


def _scramble(text: str) -> str:
    """Replace each character with a seeded choice from the same alphabet, preserving case.

    Punctuation is unchanged, and hexadecimal values remain hexadecimal.
    """
    alphabet_cases = " ".join(
        f"WHEN c RLIKE {quoted(pattern)} THEN {_seeded_choice(alphabet, 'i')}"
        for pattern, alphabet in _ALPHABETS.items()
    )
    lowercase_char = f"""CASE WHEN hexadecimal AND c RLIKE '[a-fA-F]' THEN {_seeded_choice(_LATIN[:6], "i")}
                {alphabet_cases} ELSE c END"""
    cased_char = let(lowercase_char, "drawn", "if(c = lower(c), drawn, upper(drawn))")
    scrambled = f"array_join(transform(split({text}, ''), (c, i) -> {cased_char}), '')"
    return let("value RLIKE '^[0-9a-fA-F:]+$'", "hexadecimal", scrambled)


def _scramble_after_prefix(prefix_pattern: str) -> str:
    """Scramble ``value``, preserving a prefix that only identifies a network, country or issuer."""
    suffix = _scramble("substring(value, length(head) + 1)")
    return let(
        f"regexp_extract(value, {quoted(f'^(?:{prefix_pattern})?')}, 0)",
        "head",
        f"head || {suffix}",
    )


def _with_luhn_digit(digits: str) -> str:
    return let(digits, "body", f"body || {_luhn_digit('body')}")


def _with_iban_digits(account: str) -> str:
    remainder = """aggregate(split(substring(account, 5) || left(account, 2) || '00', ''), 0,
        (rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97)"""
    check_digits = f"lpad(string(98 - {remainder}), 2, '0')"
    return let(
        account,
        "account",
        f"left(account, 2) || {check_digits} || substring(account, 5)",
    )


def _build_name_by_script(part_exprs: dict[str, str]) -> str:
    """Build a name with the same script and number of hyphenated parts as ``value``."""
    cases = " ".join(
        f"WHEN value RLIKE {quoted(rf'^\p{{Is{script}}}')} THEN {part_expr}"
        for script, part_expr in part_exprs.items()
    )
    return f"""initcap(array_join(transform(sequence(1, size(split(value, '-'))),
        k -> CASE {cases} ELSE {part_exprs["Latin"]} END), '-'))"""


def _generate_name(
    script: str, is_female: str, suffixes: tuple[str, str], num_syllables: str
) -> str:
    consonants, vowels, *_ = _NAME_PARTS[script]
    syllable = (
        f"{_seeded_choice(consonants, 'k, n')} || {_seeded_choice(vowels, 'k, -n')}"
    )
    return f"""array_join(transform(sequence(1, {num_syllables}), n -> {syllable}), '')
        || if({is_female}, '{suffixes[0]}', '{suffixes[1]}')"""


def _generate_given_name() -> str:
    """Pick a common name of the same gender, or a synthetic one after repeated collisions."""
    is_female = f"""CASE
        WHEN array_contains({_sql_array(_get_given_names(0))}, substring_index(value, '-', 1)) THEN true
        WHEN array_contains({_sql_array(_get_given_names(1))}, substring_index(value, '-', 1)) THEN false
        WHEN titled <> 0 THEN titled > 0 ELSE value RLIKE '{_FEMALE_GIVEN_ENDING}' END"""
    return _build_name_by_script(
        {
            script: f"""if(attempt < 3,
                if({is_female}, {_seeded_choice(female_names.split(), "k")}, {_seeded_choice(male_names.split(), "k")}),
                {_generate_name(script, is_female, _NAME_PARTS[script][3], "attempt - 1")})"""
            for script, (female_names, male_names) in GIVEN_NAMES.items()
        }
    )


def _generate_family_name() -> str:
    """Generate a family name. Each retry adds a syllable, giving about 80x more candidates."""
    is_female = f"value RLIKE '{_FEMALE_ENDING}'"
    return _build_name_by_script(
        {
            script: _generate_name(script, is_female, suffixes, "3 + attempt")
            for script, (_, _, suffixes, _) in _NAME_PARTS.items()
        }
    )


_RANDOM_HAN_CHAR = (
    "decode(unhex(hex(19968 + pmod(xxhash64(seed, k), 20902))), 'UTF-16BE')"
)
_HAN_SURROGATE = f"""array_join(transform(sequence(1, length(value)), k -> CASE
    WHEN attempt > 2 AND (k > 1 OR attempt > 4) THEN {_RANDOM_HAN_CHAR}
    WHEN k = 1 THEN {_seeded_choice(_HAN_FAMILY, "k")} ELSE {_seeded_choice(_HAN_GIVEN, "k")} END), '')"""


# From this attempt on, the format is assumed to be exhausted and each retry adds one digit.
_WIDEN_FROM_ATTEMPT = 24
_EXTRA_DIGITS = f"""if(attempt < {_WIDEN_FROM_ATTEMPT}, '', array_join(
    transform(sequence({_WIDEN_FROM_ATTEMPT}, attempt), k -> {_seeded_choice(_DIGITS, "-k")}), ''))"""

_IPV4_SURROGATE = f"""array_join(transform(split(value, '[.]'), (octet, i) -> string(CASE
    WHEN attempt >= {_WIDEN_FROM_ATTEMPT // 3} THEN pmod(xxhash64(seed, i), 256)
    WHEN length(octet) = 1 THEN pmod(xxhash64(seed, i), 10)
    WHEN length(octet) = 2 THEN 10 + pmod(xxhash64(seed, i), 90)
    ELSE 100 + pmod(xxhash64(seed, i), 156) END)), '.')"""

_HOUSE_DIGITS = "substring(substring_index(value, ' ', 1), 2)"
_STREET_SURROGATE = f"""concat_ws(' ', {_seeded_choice(_DIGITS[1:], "-1")} || {_scramble(_HOUSE_DIGITS)},
    {_generate_family_name()}, substring_index(value, ' ', -1))"""

_TLD_PATTERN = "'[.][^.]*$'"
_CARD_BODY = (
    f"left({_scramble_after_prefix('.')}, length(value) - 1) || {_EXTRA_DIGITS}"
)

SURROGATE = f"""CASE kind
    WHEN 'given_name' THEN {_generate_given_name()}
    WHEN 'family_name' THEN {_generate_family_name()}
    WHEN 'full_name' THEN {_HAN_SURROGATE}
    WHEN 'email' THEN {_EXTRA_DIGITS} || {_scramble(f"regexp_replace(value, {_TLD_PATTERN}, '')")}
        || regexp_extract(value, {_TLD_PATTERN}, 0)
    WHEN 'card' THEN {_with_luhn_digit(_CARD_BODY)}
    WHEN 'phone' THEN {_scramble_after_prefix(".")} || {_EXTRA_DIGITS}
    WHEN 'iban' THEN {_with_iban_digits(f"{_scramble_after_prefix('..')} || {_EXTRA_DIGITS}")}
    WHEN 'street' THEN {_STREET_SURROGATE}
    WHEN 'ipv4' THEN {_IPV4_SURROGATE} || {_EXTRA_DIGITS}
    ELSE {_scramble_after_prefix(_TOKEN_PREFIXES)} || {_EXTRA_DIGITS} END"""

# Format the surrogate to match the separators or case of the original mention.
_POSITION_IN_VALUE = f"length(value) - length(regexp_replace(substr(mention, i + 2), {_SEPARATOR_PATTERN}, ''))"
REPLACEMENT = f"""CASE
    WHEN kind IS NULL THEN mention
    WHEN {_IS_NUMBER_KIND} THEN array_join(transform(split(mention, ''), (c, i) ->
            if(c RLIKE {_SEPARATOR_PATTERN} OR {_POSITION_IN_VALUE} < 1, c,
               substring(surrogate, {_POSITION_IN_VALUE}, 1))), '')
        || substring(surrogate, length(value) + 1)
    WHEN {_IS_NAME_KIND} THEN if(mention = upper(mention), upper(surrogate),
        array_join(transform(split(surrogate, '-'), part -> initcap(part)), '-'))
    WHEN {_IS_CASE_INSENSITIVE_KIND} THEN array_join(transform(split(surrogate, ''), (c, i) ->
            if(substring(mention, i + 1, 1) = substring(value, i + 1, 1), c, upper(c))), '')
    ELSE surrogate END"""
