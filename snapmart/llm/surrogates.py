"""Replace personal data in texts by keyed surrogates of the same kind, script and format.

A surrogate is made by a keyed permutation of all strings that have the
entity's pattern: digits stay digits, vowels stay vowels of the same alphabet,
capitals stay capitals, and separators stay. So the same entity has the same
surrogate everywhere, two entities never share one, and none is its own. A
result that fails its kind's check (a valid card number stays valid, a private
network address stays private) is permuted again until it passes; as all
originals pass, this keeps surrogates distinct. No table of entities is needed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import strings

#: Given names by script and gender; a name is replaced by another of its own list.
GIVEN_NAMES = [
    "Alice Amelia Anna Barbara Caroline Charlotte Claire Daniela Elena Emily Emma Greta Hannah Ingrid Isabel Julia Katharina Laura Linda Lucia Margaret Maria Mary Olivia Patricia Sarah Sophie Susan Teresa Ursula Victoria Amy Angela Betty Carol Catherine Diane Donna Grace Helen Janet Joan Kathleen Lucy Rachel Ruth Sharon".split(),
    "Albert Alexander Andrew Antonio Benjamin Carlos Charles Daniel David Edward Fernando François George Henry James Jean John Joseph Jürgen Louis Manuel Michael Oliver Patrick Peter Robert Stefan Thomas Wilhelm William Adam Arthur Ben Dennis Donald Frank Gary Gregory Harry Jack Jason Kenneth Larry Mark Martin Philip Scott Simon Tom Walter".split(),
    "Aisha Amina Ananya Anjali Deepa Divya Fatima Kavita Lakshmi Layla Meera Neha Nisha Pooja Priya Shreya Sunita Yasmin Zainab".split(),
    "Abdullah Ahmed Amit Arjun Ashok Hassan Ibrahim Khalid Mehmet Mohammed Mustafa Omar Rahul Rajesh Sanjay Sunil Suresh Vijay Vikram Yusuf".split(),
    "Akiko Ayumi Chiamaka Chidinma Folake Haruka Keiko Ngozi Sakura Thandiwe Yetunde Yoko Yumiko".split(),
    "Chinedu Emeka Hiroshi Kenji Kwame Oluwaseun Sipho Takashi Takeshi Tunde Yuki".split(),
    "Agnieszka Amanda Astrid Beatriz Camila Carmen Christina Deborah Elizabeth Francesca Giulia Jennifer Jessica Karen Katarzyna Kimberly Lisa Magdalena Michelle Nancy Natalia Rebecca Sandra Sofia Stephanie Susanne Svetlana Tatiana".split(),
    "Alejandro Anthony Brian Christopher Diego Dmitri Eric Francesco Giovanni Giuseppe Gustav Hans Jeffrey Jonathan Juan Kevin Krzysztof Lars Luca Matthew Miguel Nicholas Pablo Paul Pedro Philippe Pierre Richard Ronald Ryan Sergei Stephen Steven Timothy Vladimir".split(),
    "Анна Вера Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Александр Алексей Борис Владимир Дмитрий Иван Николай Павел Сергей Юрий".split(),
    "Αικατερίνη Άννα Δήμητρα Ελένη Ιωάννα Μαρία Σοφία".split(),
    "Αλέξανδρος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
]
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora г-н г-жа Κύριος Κυρία".split()
#: Endings of family names that tell a gender, and so stay.
GENDERED = re.compile(r"(?:ова|ева|ина|ская|ов|ев|ин|ский|ová|ova|eva|ska|ski|ου|ης|ος)$")
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñß", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
HEX = ["0123456789", "abcdef"]
#: Country codes of phone numbers; those not told here have three digits.
COUNTRY_CODE = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})")

_NAME = r"[^\W\d_a-zà-öø-ÿа-яα-ω][^\W\d_]+"
#: Numbers as they are written inside a country: 3-3-4 digits, or an area code after a 0. Dates and social security numbers aren't.
_NATIONAL = (
    r"(?<!\d[./-])(?:(?:1[ .-])?[2-9]\d{2}(?:-\d{3}-| \d{3} |\.\d{3}\.)\d{4}"
    r"|(?!\d\d[ ./-]\d\d[ ./-]\d{4}|\d{3}-\d\d-\d{4})(?=(?:[ ./-]?\d){9})0(?:0[1-9]\d|[1-9]\d{0,3})[ ./-]\d{2,8}(?:[ .-]\d{2,4}){0,4})(?!\w|[.-]\d)"
)
#: Entities begin where no word goes on, which is tested first as it rules out most places.
ENTITIES = re.compile(
    r"(?<!\w)(?:(?P<email>(?<![.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+)"
    r"|(?P<ip>(?<!\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{3}\))(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    rf"|{_NATIONAL})"
    r"|(?P<secret>(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?!\w))"
    r"|(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<card>(?<!\.)\d(?:[ -]?\d){12,18}(?!\d))"
    r"|(?P<ssn>(?<!-)\d{3}-\d{2}-\d{4}(?![\w-]))"
    rf"|(?P<person>(?=[^\W\d_a-zà-öø-ÿа-яα-ω])(?:(?:{'|'.join(TITLES)})\.? {_NAME}(?: {_NAME})?|(?:{'|'.join(n for names in GIVEN_NAMES for n in names)}) {_NAME})))"
)
#: Entities, and all words that may be names of people found elsewhere in a text.
ENTITIES_OR_NAMES = re.compile(rf"{ENTITIES.pattern}|(?P<name>(?<!\w){_NAME}(?!\w))")
UP_TO_THREE_NAMES = re.compile(rf"{_NAME}(?: {_NAME}){{0,2}}(?!\w)")
_FULL = rf"{_NAME}(?:[ ]{_NAME}){{1,2}}"
#: Full names that the words around them tell: how people introduce themselves, sign, or are written before their address.
INTRODUCED = re.compile(
    r"(?<!\w)(?:[Mm]y name is|I am called|[Ff]ull name:|Name:|Author:|[Ss]igned by|[Ww]ritten by|[Rr]egards,|[Ss]incerely,|[Ii]ch heiße|[Mm]ein Name ist|Grüßen,?|[Jj]e m'appelle|Cordialement,|[Mm]e llamo|Atentamente,|[Мм]еня зовут|[Μμ]ε λένε)"
    rf"\s+({_FULL})|(?<!\w)({_FULL})(?=,? ?[<(][\w.+-]+@| (?:was born|lives in|wohnt in|wurde am|habite à|vive en|nació)(?!\w))"
)


def _round(key: bytes, tweak: str, turn: int, half: int, bits: int) -> int:
    made = hashlib.shake_256(b"|".join([key, tweak.encode(), b"%d" % turn, b"%x" % half])).digest((bits + 7) // 8)
    return int.from_bytes(made, "big") & ((1 << bits) - 1)


def permuted(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of range(size) by a Feistel network, or its inverse."""
    bits = max(1, ((size - 1).bit_length() + 1) // 2)
    while True:
        a, b = value >> bits, value & ((1 << bits) - 1)
        for turn in range(7, -1, -1) if back else range(8):
            a, b = (b ^ _round(key, tweak, turn, a, bits), a) if back else (b, a ^ _round(key, tweak, turn, b, bits))
        value = a << bits | b
        if value < size:
            return value


def another(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of range(size) that is one cycle: it leaves no value where it is, if there are two."""
    return permuted((permuted(value, size, key, tweak) + 1) % size, size, key, tweak, back=True)


def reworded(text: str, key: bytes, kind: str, alphabets: list[str] = ALPHABETS, passes: Callable[[str], bool] = lambda _: True) -> str:
    """Another string of the same pattern; characters outside the alphabets stay."""
    places = [(i, next((a for a in alphabets if c.lower() in a), "")) for i, c in enumerate(text) if len(c.lower()) == 1]
    places = [(i, a) for i, a in places if a]
    pattern = kind + "|" + "".join(str(alphabets.index(a)) for _, a in places)
    size, value = 1, 0
    for i, a in places:
        size, value = size * len(a), value * len(a) + a.index(text[i].lower())
    while True:
        value = rest = another(value, size, key, pattern)
        out = list(text)
        for i, a in reversed(places):
            rest, at = divmod(rest, len(a))
            out[i] = a[at].upper() if text[i].isupper() and len(a[at].upper()) == 1 else a[at]
        if passes(made := "".join(out)):
            return made


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _digits(text: str, key: bytes, kind: str, passes: Callable[[str], bool] = lambda _: True) -> str:
    """Other digits in the same layout. However a number is written, its digits become the same ones."""
    made = iter(reworded("".join(c for c in text if c.isdigit()), key, kind, passes=passes))
    return "".join(next(made) if c.isdigit() else c for c in text)


def _private(address: int) -> bool:
    return address >> 24 in (10, 127) or address >> 20 == 0xAC1 or address >> 16 == 0xC0A8


def _address(text: str, key: bytes) -> str:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return text
    value = start = int.from_bytes(bytes(parts), "big")
    while True:
        value = another(value, 1 << 32, key, "ip")
        if _private(value) == _private(start) and (value >> 24 in range(1, 224)) == (start >> 24 in range(1, 224)):
            return ".".join(map(str, value.to_bytes(4, "big")))


def _person(text: str, key: bytes) -> str:
    out = []
    for word in text.split(" "):
        names = next((n for n in GIVEN_NAMES if word in n), None)
        if word.rstrip(".") in TITLES:
            out.append(word)
        elif names:
            out.append(names[another(names.index(word), len(names), key, names[0])])
        else:
            # A surrogate has the ending of its original and no longer one, so names with different endings never meet.
            end = _gendered(word)
            fits = lambda made, end=end: _gendered(made + end) == end and not any(made + end in n for n in GIVEN_NAMES)
            out.append(reworded(word[: len(word) - len(end)], key, "name" + end, passes=fits) + end)
    return " ".join(out)


def _gendered(name: str) -> str:
    end = GENDERED.search(name)
    return end[0] if end and end.start() > 2 else ""


def _phone(text: str, key: bytes) -> str:
    """Another number in the same layout. The country code and a leading 0 or 1 that only dials stay.

    The rest is replaced alike, whether the number is written with them or without.
    """
    country = COUNTRY_CODE.match(text)
    at = country.end() if country else 0
    digits = [i for i in range(at, len(text)) if text[i].isdigit()]
    if text[digits[0]] == "0" or (not country and len(digits) == 11 and text[digits[0]] == "1"):
        del digits[0]
    number, out = "".join(text[i] for i in digits), list(text)
    dials = lambda number: number[0] in "01"
    for i, c in zip(digits, reworded(number, key, "phone", passes=lambda made: dials(made) == dials(number)), strict=True):
        out[i] = c
    return "".join(out)


def iban_rest(account: str) -> int:
    """The remainder that is 1 for a valid account number without spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _iban(text: str, key: bytes) -> str:
    """Another account of the same country, with right check digits if the original has them."""
    account = text.replace(" ", "")
    country, kind = account[:2], "iban" + account[:2]
    if iban_rest(account) == 1:
        rest = reworded(account[4:], key, kind)
        made = f"{country}{98 - iban_rest(f'{country}00{rest}'):02d}{rest}"
    else:
        made = country + reworded(account[2:], key, kind, passes=lambda made: iban_rest(country + made) != 1)
    left = iter(made)
    return "".join(c if c == " " else next(left) for c in text)


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The surrogate of one entity."""
    if kind == "email":
        name, _, domain = text.lower().rpartition("@")
        host, _, top = domain.rpartition(".")
        made = f"{reworded(name, key, 'email')}@{reworded(host, key, 'host')}.{top}"
        return made.upper() if text.isupper() else made
    if kind == "ip":
        return _address(text, key)
    if kind == "phone":
        return _phone(text, key)
    if kind == "iban":
        return _iban(text, key)
    if kind == "card":
        valid = luhn(text)
        return _digits(text, key, "card", lambda made: luhn(made) == valid)
    if kind == "secret":
        return reworded(text, key, "secret", HEX)
    if kind in ("person", "name"):
        return _person(text, key)
    return _digits(text, key, kind)


def told_names(text: str, matches: list[re.Match]) -> set[str]:
    """Full names that the words around them or an e-mail address in the text tell."""
    names = {m[1] or m[2] for m in INTRODUCED.finditer(text)}
    for m in matches:
        if m.lastgroup == "email" and len(parts := re.findall(r"[^\W\d_]{2,}", m[0].partition("@")[0])) == 2:
            names |= {name for a, b in (parts, parts[::-1]) if (name := f"{a.capitalize()} {b.capitalize()}") in text}
    return names


def entities(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of all entities. Names of a person are found where they stand alone, too."""
    matches = list(ENTITIES.finditer(text))
    names = told_names(text, matches)
    names |= {w for x in [*names, *(m[0] for m in matches if m.lastgroup == "person")] for w in x.split(" ") if w.rstrip(".") not in TITLES}
    if not names:
        yield from ((m.lastgroup, *m.span()) for m in matches)
        return
    at = 0
    while m := ENTITIES_OR_NAMES.search(text, at):
        start, at = m.span()
        if m.lastgroup != "name":
            yield m.lastgroup, start, at
            continue
        words = UP_TO_THREE_NAMES.match(text, start)[0].split(" ")
        known = next((name for n in range(len(words), 0, -1) if (name := " ".join(words[:n])) in names), None)
        if known:
            at = start + len(known)
            yield "name", start, at


def mask_text(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and where they are in it."""
    parts, found, at, size = [], [], 0, 0
    for kind, start, end in entities(text):
        made = surrogate(kind, text[start:end], key)
        parts += [text[at:start], made]
        size += start - at
        found.append({"kind": kind, "start": size, "surrogate": made})
        at, size = end, size + len(made)
    return "".join([*parts, text[at:]]) if found else text, found


def mask(text: Column, key: bytes) -> Column:
    """(text, entities) of each whole text: the masked text and the surrogates (kind, start, surrogate) in it.

    The same ``key`` gives the same surrogates, in every document and run. A
    null text stays null, without entities.
    """

    @F.arrow_udf("struct<text:string,entities:array<struct<kind:string,start:int,surrogate:string>>>")
    def mask_texts(texts: pa.Array) -> pa.Array:
        made = [mask_text(x, key) for x in strings(texts)]
        entity = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("surrogate", pa.string())])
        valid = texts.is_valid().to_pylist()
        columns = [pa.array([t if ok else None for (t, _), ok in zip(made, valid, strict=True)], pa.string()), pa.array([e for _, e in made], pa.list_(entity))]
        return pa.StructArray.from_arrays(columns, ["text", "entities"])

    return mask_texts(text)


def masked(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in place of the personal data in its texts; other columns stay."""
    return docs.withColumn(text, mask(F.col(text), key)["text"])
