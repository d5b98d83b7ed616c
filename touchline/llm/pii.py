"""Personal data in texts, found by anchors that local parsers expand.

One Aho-Corasick pass over a text finds the characters and words that personal
data cannot do without: at-signs, plus signs, digits, URL schemes and cues such
as "IBAN" or "passport". At each anchor a small parser reads outwards, finds
where the value begins and ends, and checks it. Text without anchors costs only
that one pass.

Kinds found, each leftmost first and without overlaps within its kind:

* ``email``: local part, at-sign and a domain of two or more labels
* ``ip``: four dotted numbers of at most 255
* ``card``: 12 to 19 digits, single blanks or hyphens between them, passing Luhn
* ``phone``: a plus sign and 9 to 15 digits with the usual separators
* ``login``: user information within a URL, as in ``https://user:word@host``
* ``account``: the number that follows an identifier cue, however that is capitalised. It has 6 to 34
  characters in groups that each hold a digit; years are none, and an IBAN must pass its check sum

A value that fails its check is dropped as a whole and is not searched again.
A null or empty text has no spans. Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import spans as sp

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

# Words that announce a personal identifier, and the schemes whose URLs can hold a login.
CUES = ("account", "iban", "passport", "ssn", "social security", "tax id", "driver licence", "driver license")
SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]++(?::[^\s/?#@]*+)?(?=@[A-Za-z0-9-])")
_ACCOUNT = re.compile(r"(?i:(?: (?:number|no\.?|id))?)[ ]?[:#=]?[ ]?([A-Z]{0,2}[0-9][0-9A-Z]*+(?:[ -][A-Z]*+[0-9][0-9A-Z]*+)*+)(?![0-9A-Za-z])")
_GROUP = re.compile(r"[0-9A-Z]+")
_YEARS = re.compile(r"(?:19|20)[0-9]{2}(?:[ -](?:19|20)[0-9]{2})*")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}")


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for sign in "@+0123456789":
        anchors.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    for scheme in SCHEMES:
        anchors.add_word(scheme, ("login", len(scheme)))
    for cue in CUES:
        anchors.add_word(cue, ("account", len(cue)))
    anchors.make_automaton()
    return anchors


_ANCHORS = _automaton()
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _lowered(text: str) -> str:
    """The text in lower case, every character in its place. A few letters become two when lowered; then only A-Z are."""
    lower = text.lower()
    return lower if len(lower) == len(text) else text.translate(_LOWER)


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _byte(number: str) -> bool:
    number = number.lstrip("0") or "0"
    return len(number) <= 3 and int(number) <= 255


def account_length(value: str) -> int:
    """How much of the groups read after a cue is an identifier: all, an IBAN at their beginning, or nothing."""
    joined, ends = "", []
    for group in _GROUP.finditer(value):
        joined += group[0]
        if len(joined) > 34:
            break
        ends.append((len(joined), group.end()))
    if value[:2].isalpha() and value[2:4].isdigit() and len(joined) >= 15:
        ibans = (end for length, end in reversed(ends) if _IBAN.fullmatch(joined, 0, length) and int("".join(str(int(c, 36)) for c in joined[4:length] + joined[:4])) % 97 == 1)
        return next(ibans, 0)
    return len(value) if 6 <= len(joined) <= 34 and not _YEARS.fullmatch(value) else 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of one text, by start and then by the order of ``KINDS``."""
    found = []
    done = dict.fromkeys(KINDS, 0)  # where the last value of each kind ended, kept or dropped
    read = 0  # end of the digit run read last
    for last, (anchor, length) in _ANCHORS.iter(_lowered(text)):
        at = last + 1 - length
        if anchor == "digit":
            if at < read:
                continue
            read = _DIGITS.match(text, at).end()
            if at >= done["ip"] and (m := _IP.match(text, at)):
                done["ip"] = m.end()
                if all(map(_byte, m[0].split("."))):
                    found.append(("ip", at, m.end()))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", at, m.end()))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                found.append(("email", start, m.end()))
        elif anchor == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append(("phone", at, m.end()))
        elif anchor == "login":
            if m := _LOGIN.match(text, last + 1):
                found.append(("login", m.start(), m.end()))
        elif last + 1 >= done["account"] and not (at and text[at - 1].isalnum()) and (m := _ACCOUNT.match(text, last + 1)):
            done["account"] = m.end()
            if length := account_length(m[1]):
                found.append(("account", m.start(1), m.start(1) + length))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(sp.SPANS)
def _spans(texts: pa.Array) -> pa.Array:
    return sp.to_arrow([find_spans(t) if t else () for t in texts.to_pylist()])


def with_pii(df: DataFrame, text_col: str = "text", into: str = "pii") -> DataFrame:
    """Add the personal data of each text as an array of (kind, start, end)."""
    return df.withColumn(into, _spans(F.col(text_col)))
