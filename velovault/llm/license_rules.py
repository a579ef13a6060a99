"""Licence mentions, found by ordered rules and resolved where they overlap.

A text is reduced to its words. Each licence has a pattern for its name, and each
way to refer to a licence has a pattern around the name; together they give some
hundred rules. A rule is tried only if one of its keywords stands in the text;
they are taken from its pattern, so that every spelling holds one. Where matches
overlap, one that lies within another of the same or a higher priority is
suppressed: the name inside a longer notice is not a second licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Label, name and SPDX identifier of each licence, as patterns over lower-case words.
LICENSES = [
    ("0bsd", r"0bsd|zero clause bsd", r"0bsd"),
    ("aal", r"attribution assurance", r"aal"),
    ("afl-3.0", r"academic free", r"afl 3 0"),
    ("agpl-3.0", r"(?:gnu )?affero general public|agpl(?:v?3| 3)?", r"agpl 3 0(?: only| or later)?"),
    ("apache-1.1", r"apache(?: software)? 1 1", r"apache 1 1"),
    ("apache-2.0", r"apache(?: software)?(?: 2(?: 0)?)?", r"apache 2 0"),
    ("apsl-2.0", r"apple public source", r"apsl 2 0"),
    ("artistic-2.0", r"(?:perl )?artistic(?: 2(?: 0)?)?", r"artistic 2 0"),
    ("beerware", r"beerware", r"beerware"),
    ("blueoak-1.0.0", r"blue oak model", r"blueoak 1 0 0"),
    ("bsd-2-clause", r"simplified bsd|(?:2|two) clause bsd|bsd (?:2|two) clause|freebsd", r"bsd 2 clause"),
    ("bsd-3-clause", r"(?:new|modified|revised) bsd|(?:3|three) clause bsd|bsd (?:3|three) clause", r"bsd 3 clause"),
    ("bsd-4-clause", r"original bsd|(?:4|four) clause bsd|bsd (?:4|four) clause", r"bsd 4 clause"),
    ("bsd", r"bsd(?: style)?", r"bsd"),
    ("bsl-1.0", r"boost software", r"bsl 1 0"),
    ("busl-1.1", r"business source", r"busl 1 1"),
    ("catosl-1.1", r"computer associates trusted open source", r"catosl 1 1"),
    ("cc-by-4.0", r"creative commons attribution(?: 4 0)?(?: international)?", r"cc by 4 0"),
    ("cc-by-nc-4.0", r"creative commons attribution non ?commercial", r"cc by nc 4 0"),
    ("cc-by-nd-4.0", r"creative commons attribution no ?deriv(?:ative)?s", r"cc by nd 4 0"),
    ("cc-by-sa-4.0", r"creative commons attribution share ?alike", r"cc by sa 4 0"),
    ("cc0-1.0", r"cc0(?: 1 0)?", r"cc0 1 0"),
    ("cddl-1.0", r"common development and distribution|cddl", r"cddl 1 0"),
    ("cecill-2.1", r"cecill", r"cecill 2 1"),
    ("cpal-1.0", r"common public attribution", r"cpal 1 0"),
    ("cpl-1.0", r"common public", r"cpl 1 0"),
    ("ecl-2.0", r"educational community", r"ecl 2 0"),
    ("efl-2.0", r"eiffel forum", r"efl 2 0"),
    ("elastic-2.0", r"elastic", r"elastic 2 0"),
    ("epl-2.0", r"eclipse(?: public)?", r"epl 2 0"),
    ("eupl-1.2", r"european union public", r"eupl 1 2"),
    ("fair", r"fair", r"fair"),
    ("gfdl-1.3", r"(?:gnu )?free documentation", r"gfdl 1 3(?: only| or later)?"),
    ("gpl-2.0", r"(?:gnu )?gplv2", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", r"(?:gnu )?gplv3", r"gpl 3 0(?: only| or later)?"),
    ("gpl", r"(?:gnu )?(?:general public|gpl)", r"gpl(?: \d 0)?(?: only| or later)?"),
    ("hpnd", r"historical permission notice and disclaimer", r"hpnd"),
    ("icu", r"icu", r"icu"),
    ("ijg", r"independent jpeg group", r"ijg"),
    ("intel", r"intel(?: open source)?", r"intel"),
    ("ipl-1.0", r"ibm public", r"ipl 1 0"),
    ("isc", r"isc", r"isc"),
    ("lgpl", r"(?:gnu )?(?:(?:lesser|library) general public|lgpl(?:v?[23])?)", r"lgpl(?: \d \d)?(?: only| or later)?"),
    ("libpng", r"libpng", r"libpng(?: 2 0)?"),
    ("lpl-1.02", r"lucent public", r"lpl 1 02"),
    ("lppl-1.3c", r"latex project public", r"lppl 1 3c"),
    ("mit", r"mit|x11 mit|expat", r"mit"),
    ("mpl-1.1", r"mozilla public 1 1", r"mpl 1 1"),
    ("mpl-2.0", r"mozilla(?: public)?", r"mpl 2 0"),
    ("ms-pl", r"microsoft public", r"ms pl"),
    ("ms-rl", r"microsoft reciprocal", r"ms rl"),
    ("mulanpsl-2.0", r"mulan permissive software", r"mulanpsl 2 0"),
    ("ncsa", r"university of illinois ncsa open source", r"ncsa"),
    ("nposl-3.0", r"non profit open software", r"nposl 3 0"),
    ("odbl-1.0", r"open (?:data commons open )?database", r"odbl 1 0"),
    ("ofl-1.1", r"(?:sil )?open font", r"ofl 1 1"),
    ("openssl", r"openssl", r"openssl"),
    ("osl-3.0", r"open software", r"osl 3 0"),
    ("php-3.01", r"php", r"php 3 01"),
    ("postgresql", r"postgresql", r"postgresql"),
    ("psf-2.0", r"python(?: software foundation)?", r"psf 2 0"),
    ("qpl-1.0", r"q(?:t)? public", r"qpl 1 0"),
    ("ruby", r"ruby", r"ruby"),
    ("sleepycat", r"sleepycat", r"sleepycat"),
    ("spl-1.0", r"sun public", r"spl 1 0"),
    ("sspl-1.0", r"server side public", r"sspl 1 0"),
    ("unicode-3.0", r"unicode", r"unicode 3 0"),
    ("unlicense", r"unlicense", r"unlicense"),
    ("upl-1.0", r"universal permissive", r"upl 1 0"),
    ("vim", r"vim", r"vim"),
    ("w3c", r"w3c(?: software notice and)?", r"w3c"),
    ("wtfpl", r"wtfpl", r"wtfpl"),
    ("zlib", r"zlib(?: libpng)?", r"zlib"),
    ("zpl-2.1", r"zope public", r"zpl 2 1"),
]
_VERSION = r"(?: (?:version |v)?\d+(?: \d+)*)?"
#: Priority, certainty and pattern of each way to refer to a licence; ``name`` stands for the long or the short name.
FORMS = {
    "identifier": (4, 1.0, r"spdx license identifier (?:{spdx})"),
    "link": (4, 0.95, r"(?:opensource|spdx) org licenses? (?:{spdx})"),
    "notice": (3, 0.95, r"(?:licen[sc]ed|released|distributed|available|published|provided|covered) under"
               r"(?: (?:the|an?))?(?: terms(?: and conditions)? of(?: the)?)? (?:{name})(?: licen[sc]e)?" + _VERSION),
    "title": (2, 0.8, r"(?:{name}) licen[sc]e" + _VERSION),
    "field": (1, 0.6, r"licen[sc]e(?: (?:is|type|name))? (?:{name})"),
}
#: Phrases whose every place is reported, suppressed or not.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Other notices: label, priority, certainty and pattern. The first ones open the texts of licences that seldom name themselves.
NOTICES = [
    ("mit", 3, 0.9, r"permission is hereby granted free of charge to any person obtaining a copy of this software and"
     r" associated documentation files"),
    ("bsl-1.0", 3, 0.9, r"permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software"),
    ("bsd", 3, 0.9, r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", 3, 0.9, r"permission to use copy modify and(?: or)? distribute this software(?: and its documentation)? for any purpose"
     r" with or without fee is hereby granted"),
    ("zlib", 3, 0.9, r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("public-domain", 2, 0.7, r"(?:in|into|to) the public domain"),
    ("proprietary", 1, 0.5, r"all rights reserved"),
    ("proprietary", 2, 0.8, r"(?:proprietary and confidential|confidential and proprietary)"),
    ("no-warranty", 1, 0.3, r"without (?:any )?warrant(?:y|ies) of any kind"),
]
#: Words that tell little: keywords only of spellings that have no other.
_EVERYDAY = frozenset(
    "and clause common free later licence license new only open original public software source university version without".split()
)
#: Licences named by everyday words. They need the word licence behind the name.
_PLAIN_NAMES = frozenset("elastic-2.0 fair icu intel openssl php-3.01 postgresql psf-2.0 ruby unicode-3.0 vim".split())
#: A text with none of these words has no rule that could match.
_GATE = (b"licen", b"spdx", b"under", b"domain", b"reserved", b"confidential", b"warrant", b"permi", b"liable")
#: Lower-cases A to Z and turns all other ASCII but digits and letters into spaces.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    name: str
    label: str
    priority: int
    certainty: float
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    phrase: bool = False


def spellings(pattern: str) -> list[str]:
    """All texts that a pattern of groups, alternatives, character sets and ``?`` matches.

    ``\\d`` stays as it is, and conditions on what follows are left out.
    """

    def read(at: int) -> tuple[list[str], int]:
        done, own = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, own, at = done + own, [""], at + 1
                continue
            if pattern.startswith(("(?:", "(?!"), at):
                ahead = pattern[at + 2] == "!"
                part, at = read(at + 3)
                part, at = [""] if ahead else part, at + 1
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = list(pattern[at + 1 : end]), end + 1
            else:
                size = 2 if pattern[at] == "\\" else 1
                part, at = [pattern[at : at + size]], at + size
            if pattern.startswith("?", at):
                part, at = [*part, ""], at + 1
            own = [o + p for o in own for p in part]
        return done + own, at

    return read(0)[0]


def keywords(pattern: str) -> frozenset[bytes]:
    """Words of which every spelling of a pattern holds at least one: the longest of each, everyday words last."""
    told = [max(text.split(), key=lambda w: ("\\" not in w, w not in _EVERYDAY, len(w))) for text in spellings(pattern)]
    return frozenset(word.encode() for word in told)


def short_name(spdx: str) -> str:
    """An SPDX identifier as people write it: MPL-2.0 is also MPL 2, MPL v2.0, MPLv2 and MPL version 2.0."""

    def version(found: re.Match[str]) -> str:
        return rf"(?: version)? ?v?{found[1]}" + (r"(?: 0|(?! \d))" if found[2] == " 0" else found[2])

    return re.sub(r" (\d+)((?: \d\w*)+)", version, spdx)


def rules() -> list[Rule]:
    """All rules, highest priority first."""

    def rule(name, label, priority, certainty, known, pattern, phrase=False):
        return Rule(name, label, priority, certainty, keywords(known), re.compile(rf"(?<= )(?:{pattern})(?= )".encode()), phrase)

    out = [rule(f"phrase:{text}", label, 0, 0.8, text, text, True) for label, text in PHRASES]
    out += [rule(f"notice:{pattern}", label, *rest, pattern, pattern) for label, *rest, pattern in NOTICES]
    for label, long, spdx in LICENSES:
        name = f"{short_name(spdx)}|{long}"
        for form, (priority, certainty, pattern) in FORMS.items():
            if label in _PLAIN_NAMES and form in ("notice", "field"):
                if form == "field":
                    continue
                pattern = pattern.replace("(?: licen[sc]e)?", " licen[sc]e")
            known = spdx if "{spdx}" in pattern else name
            out.append(rule(f"{form}:{label}", label, priority, certainty, known, pattern.format(name=name, spdx=spdx)))
    return sorted(out, key=lambda r: -r.priority)


def detect(words: list[bytes], ordered: list[Rule]) -> list[dict]:
    """All matches in a list of words, with the words they cover and whether another suppresses them."""
    text, present = b" " + b" ".join(words) + b" ", set(words)
    found = []
    for rule in ordered:
        if not rule.keywords.isdisjoint(present):
            at, index = 0, -1
            for match in rule.pattern.finditer(text):
                index += text.count(b" ", at, match.start())
                at = match.start()
                found.append((index, index + match[0].count(b" "), rule))
    # Of equal matches the one with the longer label, such as gpl-3.0 and not gpl, suppresses the others.
    found.sort(key=lambda f: (f[0], -f[1], -f[2].priority, -len(f[2].label), f[2].name))
    out, open_ = [], []
    for first, last, rule in found:
        open_ = [o for o in open_ if o[0] >= first]
        inside = any(o[0] >= last and o[1] >= rule.priority for o in open_)
        if not inside:
            open_.append((last, rule.priority))
        out.append({"rule": rule.name, "label": rule.label, "certainty": rule.certainty, "first_word": first,
                    "last_word": last, "phrase": rule.phrase, "suppressed": inside})
    return out


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``found``: each row's words and licence matches, in the order they stand.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII;
    A to Z count as lower case. A match names its rule and label, how certain it is
    (0 to 1), its first and last word (from 0), and whether it is one of the plain
    phrases and suppressed by another match. Nulls count as empty texts, and all
    rows stay.
    """
    item = ("struct<rule:string,label:string,certainty:double,first_word:bigint,last_word:bigint,"
            "phrase:boolean,suppressed:boolean>")
    kind = pa.struct([("rule", pa.string()), ("label", pa.string()), ("certainty", pa.float64()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("phrase", pa.bool_()), ("suppressed", pa.bool_())])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered = rules()
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1).cast(pa.binary()):
                plain = (text.as_py() or b"").translate(_WORDS)
                words = plain.split()
                counts.append(len(words))
                found.append(detect(words, ordered) if any(g in plain for g in _GATE) else [])
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(kind))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "found"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        of_batches, f"id long, n_words long, found array<{item}>"
    )
