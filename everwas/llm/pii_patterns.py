"""Java regular expressions for detecting PII, and pools of surrogate person names."""

from typing import NamedTuple


class IdentifierPattern(NamedTuple):
    """Identifier regex. Only `body` is replaced; `lead` and `tail` are non-sensitive context indicating its kind."""

    kind: str
    body: str
    lead: str = ""
    tail: str = ""

    @property
    def pattern(self) -> str:
        return f"({self.lead})({self.body})({self.tail})"


class NamePool(NamedTuple):
    """Surrogate names of one kind, used to replace names that match the `shape` regex."""

    kind: str
    shape: str
    names: str


# Thai, kana and Han are written without spaces, so a value may be directly adjacent to one of their characters.
_UNSPACED_SCRIPT_CHAR = r"[\u0e00-\u0e7f\u3040-\u30ff\u4e00-\u9fff]"
_WORD_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_CHAR}]]"
# Cheaply reject most positions: no entity starts inside a lowercase word, or with one followed by another word.
_NOT_PLAIN_PROSE = r"(?<![a-z])(?!\s|\p{Ll}++[,.]? \p{L})"
_EMAIL_LOCAL_PART = (
    f"(?!@)[{_WORD_CHAR}._%+-]{{0,256}}+{_UNSPACED_SCRIPT_CHAR}{{0,64}}+"
)
_TOP_LEVEL_DOMAIN = (
    rf"[\p{{L}}&&[^{_UNSPACED_SCRIPT_CHAR}]]{{2,24}}|{_UNSPACED_SCRIPT_CHAR}{{2,8}}"
)
_HEX_GROUP = r"(?::\p{XDigit}{1,4})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL = (
    r"(?=[\w-]{3,40}+[\"']? {0,3}[:=])(?i:[\w-]{0,30}(?:key|secret|token|password|passwd))"
    r"[\"']? {0,3}[:=] {0,3}[\"']?|Bearer "
)

# Order matters: when two patterns match at the same position, the first takes precedence.
IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email",
        _EMAIL_LOCAL_PART + r"@(?:[\p{L}\p{N}-]{1,63}\.){1,8}",
        tail=_TOP_LEVEL_DOMAIN,
    ),
    IdentifierPattern("hex_secret", r"\p{XDigit}{16,}+(?![\w/+-])", lead=_SECRET_LABEL),
    IdentifierPattern(
        "secret",
        r"(?=[\w/+.-]{0,64}\d)[\w/+.-]{7,}\w|(?<=[\"'])[^\s\"']{6,}+(?![^\"'])",
        lead=_SECRET_LABEL,
    ),
    IdentifierPattern(
        "secret",
        r"(?=[\w-]{0,64}[\dA-Z])[\w-]{16,}+",
        lead=r"AKIA|AIza|gh[opsru]_|[sp]k_live_|sk-|xox[abp]-",
    ),
    IdentifierPattern("secret", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", lead="eyJ"),
    IdentifierPattern(
        "private_key",
        r"[A-Za-z\d+/=\\\s]{16,}+",
        lead="PRIVATE KEY-----",
        tail="-----END",
    ),
    IdentifierPattern(
        "iban", r"\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?", lead="[A-Z]{2}"
    ),
    IdentifierPattern(
        "card", r"(?<!\d\.)\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    IdentifierPattern("social_security", r"\d{3}-\d{2}-\d{4}"),
    IdentifierPattern("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    IdentifierPattern(
        "hex_address",
        r"(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}|(?:\p{XDigit}{2}:){5}\p{XDigit}{2}",
    ),
    IdentifierPattern(
        "hex_address",
        f"{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}}",
        lead=r"[23]\p{XDigit}{3}|f[cde]\d\p{XDigit}",
    ),
    IdentifierPattern(
        "phone",
        r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
        lead=r"(?:\+?1[ .-]?)?",
    ),
    IdentifierPattern(
        "phone",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ -]?\d){6,11}",
        lead=r"\+(?:\d{1,3}[ -]|[17]|\d{2})",
    ),
)

# Case-insensitive character ranges. Each character is replaced by another from the same range.
ALPHABETS = (
    "09",
    "az",
    "àö",
    "øþ",
    "αρ",
    "σω",
    "ая",
    "את",
    "ءغ",
    "في",
    "कह",
    "ぁゖ",
    "ァヺ",
    "一鿿",
    "가힣",
)
HEX_ALPHABETS = ("09", "af")
OCTET_RANGES = ((0, 9), (10, 99), (100, 255))

FEMALE_TITLES = "Mrs Ms Miss Madame Mme Frau Señora Sra Госпожа Κυρία".split()
MALE_TITLES = "Mr Sir Monsieur Herr Señor Sr Господин Κύριος".split()
OTHER_TITLES = "Dr Prof Mx".split()

_CYRILLIC = r"^\p{IsCyrillic}"
_GREEK = r"^\p{IsGreek}"
_ANY = "^"

# The first matching pool is used. The female and male pools are also used to detect names without a title.
NAME_POOLS = (
    NamePool(
        "female",
        _CYRILLIC,
        "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    ),
    NamePool(
        "male",
        _CYRILLIC,
        "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей Юрий",
    ),
    NamePool("given", _CYRILLIC, "Валя Женя Саша Слава"),
    NamePool(
        "surname",
        _CYRILLIC + ".*[ая]$",
        "Волкова Козлова Лебедева Морозова Орлова Павлова Попова Соколова",
    ),
    NamePool(
        "surname", _CYRILLIC, "Волков Козлов Лебедев Морозов Орлов Павлов Попов Соколов"
    ),
    NamePool("female", _GREEK, "Αικατερίνη Βασιλική Ειρήνη Ελένη Μαρία Σοφία"),
    NamePool("male", _GREEK, "Γεώργιος Δημήτριος Ιωάννης Κώστας Νίκος Χρήστος"),
    NamePool("given", _GREEK, "Άλεξ Κρις Νικόλ Σταμ"),
    NamePool(
        "surname", _GREEK, "Αντωνίου Βασιλείου Γεωργίου Δημητρίου Νικολάου Οικονόμου"
    ),
    NamePool(
        "female",
        _ANY,
        "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Hannah Isabel Jane Jennifer Julia Laura Linda "
        "Lucía Maria Marie Mary Olivia Sarah Sophie Susan",
    ),
    NamePool(
        "male",
        _ANY,
        "Andrew Antonio Carlos Charles Daniel David Hans Jacques James Javier John José Joseph Juan Klaus Lukas "
        "Michael Paul Peter Pierre Richard Robert Thomas William",
    ),
    NamePool("given", _ANY, "Alex Casey Dominique Jamie Kim Morgan Robin Sam"),
    NamePool(
        "surname",
        _ANY,
        "Baker Becker Bernard Brown Clark Davis Dubois Evans Fischer García Hoffmann Johnson Jones Laurent López "
        "Miller Moreau Pérez Romero Schmidt Smith Taylor Weber Wilson",
    ),
)


def get_pool_names(kind: str) -> list[str]:
    return [
        name for pool in NAME_POOLS if pool.kind == kind for name in pool.names.split()
    ]


def with_word_boundaries(*patterns: str) -> str:
    """Combine patterns from this module into an alternation that cannot start or end inside a word."""
    return (
        f"{_NOT_PLAIN_PROSE}(?<!{_WORD_CHAR})(?:{'|'.join(patterns)})(?!{_WORD_CHAR})"
    )


TITLES = [*FEMALE_TITLES, *MALE_TITLES, *OTHER_TITLES]
NAME_PATTERN = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAME_PATTERN = (
    rf"(?:{'|'.join([*get_pool_names('female'), *get_pool_names('male')])}) "
)
PERSON_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:(?:{_TITLE_PATTERN}){{1,3}}(?:{NAME_PATTERN} )?|(?:{_GIVEN_NAME_PATTERN}){{1,2}}){NAME_PATTERN}"
ANY_IDENTIFIER_PATTERN = "|".join(
    f"(?:{identifier.lead})(?:{identifier.body})(?:{identifier.tail})"
    for identifier in IDENTIFIER_PATTERNS
)
