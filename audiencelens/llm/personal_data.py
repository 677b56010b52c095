"""Personal data in texts, by anchors.

An Aho-Corasick automaton finds the characters and cues at which personal data can
stand: at-signs, plus signs, digits, URL schemes and words such as "token". At each
of them a small parser looks for the item's boundaries and checks it. Every parser
reads each part of a text once, so very long texts take time in proportion.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "link", "iban", "secret", "account")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGITS = re.compile(r"[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LINK = re.compile(
    r"""[a-z]+://(?:[^\s"'<>/@]++@[^\s"'<>]+"""  # a user before the host, or after it: /~user
    r"""|(?=[^\s"'<>/][^\s"'<>/.]*+\.[^\s"'<>/])[^\s"'<>/]++/[~@][^\s"'<>]+)""", re.I
)
_IBAN = re.compile(r"[\s:#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_SECRET = re.compile(r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{8,})")
_ACCOUNT = re.compile(r"(?:\s(?:no|number|id))?[.:#]?\s{0,3}#?([0-9][0-9-]{4,}[0-9])", re.I)
_CUES = {
    "link": ("http://", "https://", "ftp://"),
    "iban": ("iban",),
    "secret": ("token", "password", "passwd", "secret", "api_key", "apikey", "api key"),
    "account": ("account", "acct", "ssn", "passport"),
}


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("email", 1))
    found.add_word("+", ("phone", 1))
    for kind, cues in _CUES.items():
        for cue in cues:
            for written in {cue, cue.upper(), cue.capitalize()}:
                found.add_word(written, (kind, len(cue)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def _passes_iban(found: str) -> bool:
    plain = found.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in a text, in order. Ends are
    exclusive, and items of one kind don't overlap."""
    out: list[tuple[int, int, str]] = []
    done = dict.fromkeys(KINDS, 0)  # up to where each kind's parser has read
    last_at = 0

    def keep(kind: str, start: int, end: int) -> None:
        out.append((start, end, kind))
        done[kind] = end

    for last, (anchor, size) in _anchors().iter(text):
        at = last + 1 - size
        if anchor == "digit":
            if at >= done["ip"]:
                if m := _IP.match(text, at):
                    done["ip"] = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
                        keep("ip", at, m.end())
                else:
                    done["ip"] = _DIGITS.match(text, at).end()
            if at >= done["card"]:
                m = _CARD.match(text, at)
                done["card"] = m.end() if m else at + 1
                if m and m.end() - at >= 14:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and passes_luhn(digits):
                        keep("card", at, m.end())
        elif anchor == "email":
            low = max(done["email"], last_at)
            start = low + len(text[low:at].rstrip(_LOCAL))
            last_at = at + 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                keep("email", start, m.end())
        elif at >= done[anchor]:
            if anchor == "phone":
                if m := _PHONE.match(text, at):
                    done["phone"] = m.end()
                    if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                        keep("phone", at, m.end())
            elif anchor == "link":
                if m := _LINK.match(text, at):
                    keep("link", at, m.end())
            elif anchor == "iban":
                if (m := _IBAN.match(text, last + 1)) and _passes_iban(m[1]):
                    keep("iban", *m.span(1))
            elif m := (_SECRET if anchor == "secret" else _ACCOUNT).match(text, last + 1):
                keep(anchor, *m.span(1))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str) -> str:
    """The text with each item replaced by its kind, as in ``<email>``. Where
    items overlap, the first one names them all."""
    parts, at, covered = [], 0, 0
    for start, end, kind in find_spans(text):
        if start >= covered:
            parts += [text[at:start], f"<{kind}>"]
        at = covered = max(covered, end)
    return "".join([*parts, text[at:]])


def _spans(texts: pa.Array) -> pa.Array:
    found = [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(t.as_py() or "")] for t in texts]
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return pa.array(found, pa.list_(kind))


def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([None if t.as_py() is None else redact(t.as_py()) for t in texts], pa.string())


def personal_data(text: Column) -> Column:
    """All personal data in a text column: an array of (kind, start, end) in
    order of start, counted in code points. Null and empty texts have none."""
    return arrow_udf(_spans, "array<struct<kind string, start long, end long>>")(text.cast("string"))


def without_personal_data(text: Column) -> Column:
    """The text with all personal data replaced by its kind; null stays null."""
    return arrow_udf(_redacted, "string")(text.cast("string"))


def listed(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
