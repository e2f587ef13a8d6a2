"""Secrets in texts: known forms, and literals that end up under a sensitive name.

The known forms are plain patterns. Beyond them, the text is read as source code or
configuration: every assignment becomes a pair of a name and the literals behind it,
where a name given a literal earlier stands for that literal. A pair counts when the
name speaks of credentials and the literal looks like a value rather than a
placeholder or a word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known forms: the pattern, the group whose length counts, and the least length.
KNOWN_FORMS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = [*KNOWN_FORMS, "literal"]

# A name, quoted or not, an optional type, and the sign that assigns. The name is read as a whole.
_TARGET = re.compile(
    r"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["']?\]?[ \t]*+"""
    r"""(?::[ \t]*+[A-Za-z_][\w.\[\]]*+[ \t]*+=(?!=)|:=|=>|=(?!=)|:)[ \t]*+""",
    re.ASCII,
)
# A quoted literal, or a bare word without the punctuation after it that isn't called or indexed.
_TERM = re.compile(
    r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`|"""
    r"""((?:[^\s"'`,;(){}\[\]<>+:.!?]|[:.!?](?=[^\s"'`,;]))++)(?![(\[])""",
    re.ASCII,
)
_JOINT = re.compile(r"[ \t]*+\+[ \t]*+")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

STRONG_NAMES = {"password", "passwd", "pwd", "passphrase", "secret", "token", "credential", "credentials", "apikey"}
WEAK_NAMES = {"key", "auth", "authorization", "bearer", "signature", "salt", "pin", "pass"}
# Words that turn a sensitive name into something about the secret rather than the secret.
HARMLESS_NAMES = {"public", "id", "name", "file", "path", "url", "type", "length", "size", "count", "field", "label", "hint", "policy"}
PLACEHOLDERS = re.compile(r"example|change.?me|your|placeholder|redacted|dummy|\$\{|\{\{|%\(|\*{3}|x{4}|^(?:none|null|true|false)$", re.I)

LEAST_SCORE = 0.5
# Bits of a literal that make it certain to be a value.
FULL_BITS = 48


def name_score(name: str) -> float:
    """How clearly a name speaks of a secret, from 0 to 1."""
    parts = {part.lower() for part in _NAME_PARTS.findall(name)}
    score = 1.0 if parts & STRONG_NAMES or {"api", "key"} <= parts else 0.7 if parts & WEAK_NAMES else 0.0
    return score * (0.3 if parts & HARMLESS_NAMES else 1)


def literal_score(value: str) -> float:
    """How much a literal looks like a generated or chosen value, from 0 to 1."""
    if len(value) < 6 or PLACEHOLDERS.search(value):
        return 0.0
    bits = -sum(n * log2(n / len(value)) for n in Counter(value).values())
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9 ]"))
    # Letters of one case, or several words, are more likely prose.
    return min(bits / FULL_BITS, 1) * (0.4 if classes < 2 or " " in value else 1)


def _known(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of every known form."""
    return [
        (m.start(), kind, m.end())
        for kind, (pattern, group, least) in KNOWN_FORMS.items()
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]


def name_literal_pairs(text: str) -> Iterator[tuple[str, list]]:
    """Every assigned name with what stands behind it, in order.

    That is a list of places of literals and of such lists, those of the names used. A
    name that is extended by itself stands for the added part only.
    """
    constants: dict[str, list] = {}
    for target in _TARGET.finditer(text):
        name, value, at = target[1], [], target.end()
        while term := _TERM.match(text, at):
            group = term.lastindex
            known = constants.get(term[group]) if group == 4 and term[group] != name else None
            joint = _JOINT.match(text, term.end())
            # A bare word is a value only where it stands alone, as in configuration.
            if known or group < 4 or (at == target.end() and not joint):
                value.append(known or term.span(group))
            if not joint:
                break
            at = joint.end()
        if value:
            # Another name for the same value shares it, so chains of names stay short.
            constants[name] = value[0] if len(value) == 1 and isinstance(value[0], list) else value
            yield name, constants[name]


def literal_places(value: list) -> list[tuple[int, int]]:
    """The places of all literals behind a name, each once."""
    places, open_lists, seen = [], [value], {id(value)}
    while open_lists:
        for part in open_lists.pop():
            if isinstance(part, tuple):
                places.append(part)
            elif id(part) not in seen:
                seen.add(id(part))
                open_lists.append(part)
    return sorted(set(places))


def secret_spans(text: str | None) -> list[tuple[int, str, int]]:
    """Start, kind and end of every secret, by start and then kind."""
    text = text or ""
    known = _known(text)
    found = set()
    for name, value in name_literal_pairs(text):
        if weight := name_score(name):
            places = literal_places(value)
            if weight * literal_score("".join(text[a:b] for a, b in places)) >= LEAST_SCORE:
                found.update(places)
    covered = sorted((start, end) for start, _, end in known)
    added, i, reach = [], 0, 0
    for start, end in sorted(found):
        while i < len(covered) and covered[i][0] <= start:
            reach = max(reach, covered[i][1])
            i += 1
        if end > reach:
            added.append((start, "literal", end))
    return sorted(known + added, key=lambda s: (s[0], KINDS.index(s[1])))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the secrets of every text as `secrets`, places given in code points.

    Returns `row`, the input row, and `secrets`, an array of start, kind and end
    (exclusive). Kinds are `assign`, `access` and `hex` for the known forms, and
    `literal` for further literals assigned to a sensitive name; one that lies within a
    known form isn't repeated. A null or empty text has none. Every row is judged alone,
    so repeated rows give the same result, and other columns are passed on untouched.
    """
    spans = F.udf(secret_spans, "array<struct<start: long, kind: string, end: long>>", useArrow=True)
    return docs.select(F.struct("*").alias("row"), spans(text).alias("secrets"))
