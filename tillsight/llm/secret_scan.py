"""Secrets in documents that hold source code or configuration.

Some secrets show by their form alone: access keys, long hexadecimal strings, and
values right after a word such as "password". Others are plain literals whose role only
the code around them tells. For those, a text is read as a sequence of assignments:
``name = "literal"``, ``"name": "literal"``, ``NAME=literal``, ``<name>literal</name>`` and
the like. A value may join literals with other names, and a literal may quote names, as in
``"https://${USER}:${PW}@host"``. What a name holds is followed back to the literals it
was built from, so in

    part = "x7Kq-93";  login = part;  db_password = login

the literal gets the role "db_password". Each literal is then scored by the most sensitive
name it reaches and by how hard the literal itself is to guess.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import read_table, short_batches

# Secrets that show by their form: kind, pattern, the group whose length counts, least length.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
BY_ROLE = "role"  # the kind of secrets found by the names they are assigned to
KINDS = (*(kind for kind, *_ in FORMS), BY_ROLE)

# How surely a word in a name says that the value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "pwd": 1.0, "pw": 0.9, "pass": 0.8, "secret": 1.0,
             "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.8, "pin": 0.6, "key": 0.5}
KEY_OWNERS = {"api", "access", "private", "secret", "signing", "encryption", "master", "account", "shared"}  # before "key"
# Last words of names that describe a secret without holding it.
DESCRIPTIONS = {"length", "len", "count", "size", "name", "id", "type", "field", "label", "url", "uri", "path", "file", "hint", "policy",
                "expiry", "expires", "ttl", "pattern", "limit", "max", "min", "prompt", "error", "message"}
PLACEHOLDERS = {"password", "secret", "changeme", "change_me", "example", "placeholder", "undefined", "required", "optional",
                "string", "default", "redacted", "hidden", "unknown", "disabled", "enabled"}
THRESHOLD = 0.5
SAFE_BITS = 24.0       # a literal of so much entropy counts in full
LEAST_CHARS = 6

# Names start only where no name goes on, and never give characters back, so the scan takes linear time.
TARGET = re.compile(r"""(?<![\w$.-])-{0,2}(["']?)([A-Za-z_$][\w$.-]*+)\1(?:\[["']([\w.-]++)["']\])?"""
                    r"""(?:[ \t]*+:[ \t]*+[A-Za-z]\w*+(?=[ \t]*+=))?[ \t]*+(?::=|=>|=(?![=~])|:(?!:))[ \t]*+""")
TERM = re.compile(r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`|([\w$@!%^&*/.~-]++)(?![(\[])""")
JOIN = re.compile(r"[ \t]*+(?:\+|\.\.|&)[ \t]*+(?=[\"'`\w$])")
ELEMENT = re.compile(r"<([A-Za-z][\w.-]*+)>([^<>\n]++)</\1>")
QUOTED_NAME = re.compile(r"\$\{?([A-Za-z_]\w*+)\}?|\{([A-Za-z_]\w*+)\}")
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def sensitivity(name: str) -> float:
    """How surely a value with this name is secret, from 0 to 1."""
    words = [word.lower() for word in NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIONS:
        return 0.0
    owned_key = any(b == "key" and a in KEY_OWNERS for a, b in zip(words, words[1:]))
    return max(1.0 if owned_key else 0.0, *(SENSITIVE.get(word, 0.0) for word in words))


def strength(literal: str) -> float:
    """How hard a literal is to guess, from 0 to 1; words, sentences and placeholders give 0."""
    if len(literal) < LEAST_CHARS or literal.lower() in PLACEHOLDERS or re.search(r"\s|^[<$%{]|^https?:[^@]*$", literal):
        return 0.0
    counts = Counter(literal)
    bits = -sum(n * math.log2(n / len(literal)) for n in counts.values())
    varied = any(c.isdigit() for c in literal) or any(not c.isalnum() for c in literal) or literal.lower() != literal != literal.title()
    return min(1.0, bits / SAFE_BITS) * (1.0 if varied else 0.6)


def assignments(text: str) -> list[tuple[str, list[tuple[int, int, bool]]]]:
    """(name, terms) in the order of the text. A term is (start, end, quoted): a literal in quotes, or a bare word,
    which is a reference if the text assigns to that name and a literal otherwise."""
    found = []
    for head in TARGET.finditer(text):
        name, terms, at = f"{head[2]} {head[3] or ''}", [], head.end()
        while term := TERM.match(text, at):
            group = term.lastindex or 0
            if group:
                terms.append((*term.span(group), group < 4))
            more = JOIN.match(text, term.end())
            if not more:
                break
            at = more.end()
        if terms:
            found.append((name.strip(), terms))
    if "</" in text:
        found += [(m[1], [(*m.span(2), True)]) for m in ELEMENT.finditer(text)]
    return found


def secrets_by_role(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, name, score) of the literals whose score reaches THRESHOLD."""
    if "=" not in text and ":" not in text and "</" not in text:
        return []
    found = assignments(text)
    holders: dict[str, list[int]] = {}
    for i, (name, _) in enumerate(found):
        holders.setdefault(name, []).append(i)
    roles: dict[tuple[int, int], tuple[float, str]] = {}
    reached = set()
    # From the most sensitive names back to what they were built from; each assignment is followed once.
    for weight, role, first in sorted(((sensitivity(name), name, i) for i, (name, _) in enumerate(found)), key=lambda x: (-x[0], x[2])):
        if not weight:
            break
        waiting = [first]
        while waiting:
            i = waiting.pop()
            if i in reached:
                continue
            reached.add(i)
            for start, end, quoted in found[i][1]:
                value = text[start:end]
                names = [a or b for a, b in QUOTED_NAME.findall(value)] if quoted else [value]
                sources = [source for name in names for source in holders.pop(name, ())]
                waiting += sources
                known = any(name in holders for name in names) or sources
                if quoted or not known and any(map(str.isdigit, value)) and any(map(str.isalpha, value)):
                    roles.setdefault((start, end), (weight, role))
    scored = ((*span, role, weight * strength(text[slice(*span)])) for span, (weight, role) in roles.items())
    return [secret for secret in scored if secret[3] >= THRESHOLD]


def secrets_in(text: str) -> list[dict]:
    """All secrets of a text by start, then kind. Literals inside a secret that shows by its form aren't listed again."""
    found = [(m.start(), k, m.end(), m[1] if kind == "assign" else None, 1.0)
             for k, (kind, pattern, group, least) in enumerate(FORMS) for m in pattern.finditer(text) if len(m[group]) >= least]
    found.sort()
    furthest, spans = 0, []
    for start, _, end, *_ in found:
        furthest = max(furthest, end)
        spans.append((start, furthest))
    place = 0
    for start, end, name, score in sorted(secrets_by_role(text)):
        while place < len(spans) and spans[place][0] <= start:
            place += 1
        if not place or spans[place - 1][1] < end:
            found.append((start, len(FORMS), end, name, score))
    return [{"kind": KINDS[k], "start": start, "end": end, "name": name, "score": score} for start, k, end, name, score in sorted(found, key=lambda s: s[:3])]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (kind, start, end, name, score).

    ``start`` and ``end`` (exclusive) count code points. ``name`` is what the value is assigned to,
    if anything. Whole texts are read; empty and NULL texts have no secrets. Rows that repeat an
    id are judged each for itself; other columns of ``docs`` are ignored."""
    short_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())]))

    def scan(batches):
        for batch in batches:
            found = [secrets_in(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], names=["id", "secrets"])
    return texts.mapInArrow(scan, f"id {texts.schema['id'].dataType.simpleString()}, secrets array<struct<"
                                  "kind:string,start:int,end:int,name:string,score:double>>").withColumnRenamed("id", id_col)


def written_spans(secrets: Column) -> Column:
    """Secrets as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts by form and a digest to compare scanners."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind, *_ in FORMS),
                        F.sha2(written_spans(of_kind(*KINDS[:-1])).cast("binary"), 256).alias("base_sha256"),
                        written_spans(F.col("secrets")).alias("spans"))
