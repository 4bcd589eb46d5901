"""Licence notices and identifier tags, found by one Aho-Corasick pass; tagged expressions are evaluated."""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.llm.batches import map_columns

#: Phrases that name a licence outright.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Other names of licences, and sentences that only their notices hold.
NOTICES = {
    "academic free license": "afl",
    "affero general public license": "agpl",
    "all rights reserved": "reserved",
    "apache licence": "apache",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "business source license": "busl",
    "cc0 1 0 universal": "cc0",
    "common development and distribution license": "cddl",
    "creative commons": "cc",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "isc license": "isc",
    "latex project public license": "lppl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "licensed under cc by": "cc",
    "licensed under the mit": "mit",
    "microsoft public license": "ms-pl",
    "mit licence": "mit",
    "mozilla public license": "mpl",
    "open data commons attribution license": "odc-by",
    "open database license": "odbl",
    "open font license": "ofl",
    "open software license": "osl",
    "permission is hereby granted free of charge": "mit",
    "permission to use copy modify and distribute this software": "isc",
    "permission to use copy modify and or distribute this software": "isc",
    "postgresql license": "postgresql",
    "python software foundation license": "psf",
    "redistribution and use in source and binary forms": "bsd",
    "server side public license": "sspl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this software is provided as is without any express or implied warranty": "zlib",
    "zlib license": "zlib",
}
#: Licence families by the start of a short identifier.
FAMILIES = ("0bsd", "afl", "agpl", "apache", "artistic", "blueoak", "bsd", "bsl", "busl", "cc", "cc0", "cddl", "cecill", "ecl", "epl", "eupl",
            "gfdl", "gpl", "isc", "lgpl", "libpng", "lppl", "mit", "mpl", "ms-pl", "ms-rl", "ncsa", "odbl", "odc-by", "ofl", "osl", "pddl", "php",
            "postgresql", "psf", "python", "ruby", "sspl", "unlicense", "upl", "w3c", "wtfpl", "x11", "zlib")
#: Families that allow any use if notices are kept.
PERMISSIVE = frozenset({"0bsd", "afl", "apache", "artistic", "blueoak", "bsd", "bsl", "cc0", "ecl", "isc", "libpng", "mit", "ms-pl", "ncsa", "odc-by", "pddl",
                        "php", "postgresql", "psf", "python", "ruby", "unlicense", "upl", "w3c", "wtfpl", "x11", "zlib"})
TAG = "spdx license identifier"
_TAGGED = re.compile(r"spdx-license-identifier\s*:[^\S\n]*([^\n]*)", re.IGNORECASE)
_PART = re.compile(r"[()]|[\w.+:-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}
#: Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def family(identifier: str) -> str | None:
    """The licence family of a short identifier such as ``Apache-2.0``; None if it isn't known."""
    name = identifier.lower()
    return max((f for f in FAMILIES if name == f or name.startswith((f + "-", f + "+"))), key=len, default=None)


def evaluate(expression: str) -> tuple[list[str], bool | None]:
    """Families that a licence expression names, and whether it lets one use the work permissively.

    ``or`` offers a choice, ``and`` binds to both sides and ``with`` adds an exception
    to the licence before it; they bind ever more tightly. What follows a complete
    expression, such as the end of a comment, is left out. The second value is None
    where the expression is broken or names a licence that isn't known.
    """
    names: list[str] = []
    values: list[bool | None] = []
    waiting: list[str] = []

    def apply() -> None:
        how, right, left = waiting.pop(), values.pop(), values.pop()
        if how == "with":
            values.append(left)
        elif how == "or":
            values.append(True if left or right else None if None in (left, right) else False)
        else:
            values.append(False if False in (left, right) else None if None in (left, right) else True)

    operand = True  # whether a licence or an opening bracket must come next
    for part in _PART.findall(expression):
        word = part.lower()
        if operand and word == "(":
            waiting.append(word)
        elif operand and word not in _BINDING and word != ")":
            exception = bool(waiting) and waiting[-1] == "with"
            found = None if exception else family(word)
            names += [found] if found else []
            values.append(None if found is None else found in PERMISSIVE)
            operand = False
        elif not operand and word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                apply()
            waiting.append(word)
            operand = True
        elif not operand and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand or "(" in waiting:
        return names, None
    while waiting:
        apply()
    return names, values[0]


def automaton() -> ahocorasick.Automaton:
    """Finds all phrases as whole words in a text whose words stand between single spaces."""
    found = ahocorasick.Automaton()
    for phrase, (kind, label) in ({p: ("notice", x) for p, x in NOTICES.items()} | {p: ("name", x) for p, x in NAMES.items()}
                                  | {TAG: ("tag", "")}).items():
        found.add_word(f" {phrase} ", (kind, label, len(phrase) + 1))
    found.make_automaton()
    return found


def scan(text: str, phrases: ahocorasick.Automaton) -> dict:
    """What ``text`` says of licences: counts, places and labels."""
    words = text.encode().translate(_WORDS).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    names, labels, places, tagged = set(), set(), [], False
    covered = upto = 0  # characters inside phrases, and where the last phrase ends
    for end, (kind, label, length) in sorted(phrases.iter(joined), key=lambda found: found[0] - found[1][2]):
        covered += max(0, end - max(end - length, upto))
        upto = max(upto, end)
        if kind == "tag":
            tagged = True
            continue
        labels.add(label)
        if kind == "name":
            names.add(label)
            places.append(end - length)
    allowed = []
    if tagged:
        for expression in _TAGGED.findall(text):
            found, permissive = evaluate(expression)
            labels.update(found)
            allowed.append(permissive)
    return {"n_words": len(words), "n_base": len(places),
            "first_word": joined.count(" ", 0, min(places)) if places else None,
            "last_word": joined.count(" ", 0, max(places)) if places else None,
            "base_labels": ",".join(sorted(names)), "labels": ",".join(sorted(labels)), "score": covered / len(joined),
            "permissive": None if not allowed or None in allowed else all(allowed)}


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with the licences that its text names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases in
    :data:`NAMES`; ``labels`` adds those of notices and tagged expressions; ``score``
    is the share of the text that the phrases and tags take up, near 1 for a bare
    notice and near 0 for a mention in passing; ``permissive`` evaluates the tagged expressions. A null text counts as empty.
    """
    fields = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
              "labels": "string", "score": "double", "permissive": "boolean"}

    def make():
        phrases = automaton()

        def run(columns):
            rows = [scan(t or "", phrases) for t in columns["text"]]
            return {"doc_id": columns["doc_id"]} | {k: [r[k] for r in rows] for k in fields}
        return run

    return map_columns(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), make,
                       ", ".join(["doc_id long", *(f"{k} {v}" for k, v in fields.items())]))
