"""Licence notices and identifier tags in whole texts.

An Aho-Corasick automaton runs once over the words of a text and finds every
notice phrase and identifier tag, however many phrases there are. Where a tag is
found, the licence expression behind it (``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``) is read by a shunting-yard parser and valued.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import plain_words

#: Phrases whose places are counted, with the label each stands for.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further notices; a phrase is written as the words it has after splitting.
NOTICE_PHRASES = {
    "apache license": "apache",
    "permission is hereby granted free of charge": "mit",
    "mit license": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "proprietary and confidential": "proprietary",
}
TAG = "spdx license identifier"
#: A tag and the marks behind it on its line: colon, quotes, spaces, emphasis.
_TAG_TEXT = re.compile(r"SPDX[^0-9A-Za-z\x80-\U0010ffff]+License[^0-9A-Za-z\x80-\U0010ffff]+Identifier"
                       r"((?:[^\w\r\n(]|_)*)", re.I)
_TOKEN = re.compile(r"[ \t]*([()]|[0-9A-Za-z][0-9A-Za-z.+:-]*)")

#: How far a licence restricts reuse, by the start of its name; the longest start that fits counts.
RESTRICTION = {
    "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1, "apache": 0.1, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.8, "cc-by-nc": 0.9, "reserved": 1.0, "proprietary": 1.0, "licenseref": 1.0,
}
#: SPDX identifiers without a hyphen, which tell them from other words only by being listed.
PLAIN_IDENTIFIERS = frozenset("""
    0bsd aal abstyles adsl afmparse aladdin amdplpa aml ampas apafml baekmuk bahyph barr beerware blessing
    borceux caldera catharon cfitsio checkmk clartistic clips cronyx crossword cryptoswift crystalstacker cube
    curl diffmark doc dotseqn dsdp dtoa dvipdfm egenix entessa epics eudatagrid eurosym fair fbm freeimage fsfap
    fsful fsfullr fsfullrsd fsfullrwd ftl furuseth fwlw gd giftware gl2ps glide glulxe glwtpl gnuplot gtkbook
    gutmann haskellreport hdf5 hdparm hidapi hpnd htmltidy icu ijg imagemagick imatix imlib2 innosetup intel ipa
    isc jam jove jpnic json kastrup kazlib latex2e leptonica lgpllr libpng libtiff loop lsof magaz mailprio
    makeindex man2html metamail minpack mips miros mit mitnfa mmixware motosoto mpich2 mplus mtll multics mup
    naumen ncl ncsa netcdf newsletr ngpl ngrep nlpl nokia nosl noweb nrl ntp nunit oar offis ogtsl oml openssl
    openvision padl pixar pkgconf plexus pnmstitch postgresql ppl psfrag psutils qhull radvd rdisc rscpl ruby
    saxpath scea schemereport sendmail sgp4 sissl sl sleepycat smlnj smppl snia snprintf sofa softsurfer soundex
    sunpro swl swrule symlinks tcl termreadkey thirdeye threeparttable tmate tosl tpdl trustedqsl ttwl ttyp0
    ucar ulem unixcrypt unlicense vim vostrom w3c w3m wsuipa wtfpl wwl wxwindows x11 xerox xfig xinetd xlock
    xnet xpp xskat xzoom zed zeeff zlib
""".split())
#: What a tag says where no licence is stated.
_NOT_STATED = {"none", "noassertion"}
#: What an unknown licence counts as, and the most that one with an exception does.
UNKNOWN, WITH_EXCEPTION = 0.9, 0.5
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def restriction(name: str) -> float:
    """0 for a licence that allows everything, 1 for one that allows nothing."""
    fits = [start for start in RESTRICTION if name.startswith(start)]
    return RESTRICTION[max(fits, key=len)] if fits else UNKNOWN


def _is_licence(word: str) -> bool:
    return "-" in word or word.rstrip("+") in PLAIN_IDENTIFIERS or restriction(word) != UNKNOWN


def read_expression(text: str, place: int = 0, announced: bool = False) -> tuple[list[str], float] | None:
    """Licence names and restriction of the expression that begins at ``place``, or None if none does.

    ``with`` binds closest, then ``and``, then ``or``. Of alternatives the least
    restrictive counts, of joint terms the most restrictive. Words after the
    expression end it, and an unclosed bracket closes there. Where a colon has
    ``announced`` the expression, its first name may be one that no list has.
    """
    names: list[str] = []
    values: list[float] = []
    waiting: list[str] = []

    def settle(until: int) -> None:
        while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= until:
            operator, right, left = waiting.pop(), values.pop(), values.pop()
            values.append(min(left, right) if operator in ("or", "with") else max(left, right))

    operand_next = True
    while token := _TOKEN.match(text, place):
        word = token[1].lower().rstrip(".:")
        if operand_next and word == "(":
            waiting.append(word)
        elif operand_next and word not in _PRECEDENCE and word not in _NOT_STATED and (
                announced and not names or _is_licence(word)):
            exception = bool(waiting) and waiting[-1] == "with"
            values.append(WITH_EXCEPTION if exception else restriction(word))
            if not exception:
                names.append(word)
            operand_next = False
        elif not operand_next and word in _PRECEDENCE:
            settle(_PRECEDENCE[word])
            waiting.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in waiting:
            settle(0)
            waiting.pop()
        else:
            break
        place = token.end()
    if not names:
        return None
    if operand_next:  # brackets and an operator without a right side are not part of the expression
        while waiting and waiting[-1] == "(":
            waiting.pop()
        waiting = waiting[:-1]
    while waiting:
        settle(0)
        waiting = waiting[:-1]
    return names, values[0]


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[tuple[str, str, bool], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label, base in phrases:
        found.add_word(f" {phrase} ", (len(phrase) + 2, label, base))
    found.make_automaton()
    return found


def scan(text: bytes | None, phrases: tuple[tuple[str, str, bool], ...]) -> dict:
    """All findings in one text; see ``license_notices`` for the fields."""
    words = plain_words(text)
    line = " " + b" ".join(words).decode("utf-8", "replace") + " "
    starts, base_labels, labels, tagged = [], set(), set(), False
    for end, (length, label, base) in _automaton(phrases).iter(line):
        if base:
            starts.append(end - length + 1)
            base_labels.add(label)
        elif label == TAG:
            tagged = True
        else:
            labels.add(label)
    labels |= base_labels
    values = [restriction(label) for label in labels]
    if tagged:
        raw = text.decode("utf-8", "replace")
        for tag in _TAG_TEXT.finditer(raw):
            if found := read_expression(raw, tag.end(), ":" in tag[1]):
                labels.update(found[0])
                values.append(found[1])
    return {"n_words": len(words), "n_base": len(starts),
            "first_word": line.count(" ", 0, min(starts)) if starts else None,
            "last_word": line.count(" ", 0, max(starts)) if starts else None,
            "base_labels": sorted(base_labels), "labels": sorted(labels), "score": max(values, default=0.0)}


_RESULT = ("n_words long, n_base long, first_word long, last_word long, "
           "base_labels array<string>, labels array<string>, score double")


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    base: Mapping[str, str] = BASE_PHRASES, notices: Mapping[str, str] = NOTICE_PHRASES) -> DataFrame:
    """One row per input row with what its whole text says about licences.

    ``n_base`` counts all places of the base phrases, ``first_word`` and
    ``last_word`` are the word numbers of the first and last of them (null
    without any), ``base_labels`` and ``labels`` what base phrases alone and all
    findings stand for, and ``score`` how far the findings restrict reuse, from 0
    to 1. A null or empty text has no words and no findings. Repeated rows stay,
    other columns are ignored, and an empty table gives an empty result.
    """
    phrases = tuple([*((p, label, True) for p, label in base.items()),
                     *((p, label, False) for p, label in notices.items() if p not in base), (TAG, TAG, False)])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())),
                        ("labels", pa.list_(pa.string())), ("score", pa.float64())])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist(
                [scan(t.as_py(), phrases) for t in batch["text"].cast(pa.binary())], schema)
            yield pa.record_batch([batch["doc_id"], *found.columns], ["doc_id", *schema.names])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"doc_id {id_type}, {_RESULT}")
