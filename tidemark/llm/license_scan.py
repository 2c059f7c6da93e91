"""License detection with ordered signature rules.

Every rule is a pattern with a keyword and a rank.  A text that holds none of
the trigger words is done at once; otherwise only rules whose keyword occurs
are matched.  Where detections overlap, one that lies inside a detection of the
same or a better rank is dropped, so "GNU Lesser General Public License v3"
does not also count as its parts.  Everything runs as column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII characters that separate words; everything else belongs to a word.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
#: White space and commas between words, with the comment marks that begin lines.
SPACE = r"[\s,]++(?:(?=[*#/])(?<=\n[ \t]{0,40})(?:[*#]++|/{2,}+)[\s,]*+)*+"
#: A text without any of these words, in lower case, names no license.
TRIGGERS = ("licen", "spdx", "creative", "domain", "reserved", "redistribut", "permission", "as-is")

#: Phrases that always count, with their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label: (keyword that must occur, pattern of the name, SPDX identifier pattern).
LICENSES = {
    "agpl": ("affero", "(?:gnu )?affero general public", "agpl-[0-9.]+"),
    "lgpl": ("lesser", "(?:gnu )?lesser general public", "lgpl-[0-9.]+"),
    "gfdl": ("free documentation", "(?:gnu )?free documentation", "gfdl-[0-9.]+"),
    "gpl": ("general public", "(?:gnu )?general public", "gpl-[0-9.]+"),
    "apache": ("apache", "apache(?: software)?", "apache-[0-9.]+"),
    "mit": ("mit", "(?:the )?mit", "mit"),
    "bsd-2-clause": ("2-clause", "(?:bsd 2-clause|2-clause bsd)", "bsd-2-clause"),
    "bsd-3-clause": ("3-clause", "(?:bsd 3-clause|3-clause bsd)", "bsd-3-clause"),
    "bsd": ("bsd", "bsd", "0bsd"),
    "mpl": ("mozilla", "mozilla public", "mpl-[0-9.]+"),
    "epl": ("eclipse", "eclipse public", "epl-[0-9.]+"),
    "eupl": ("european union", "european union public", "eupl-[0-9.]+"),
    "cddl": ("common development", "common development and distribution", "cddl-[0-9.]+"),
    "cpl": ("common public", "common public", "cpl-[0-9.]+"),
    "isc": ("isc", "isc", "isc"),
    "zlib": ("zlib", "zlib(?:/libpng)?", "zlib"),
    "boost": ("boost", "boost software", "bsl-[0-9.]+"),
    "artistic": ("artistic", "artistic", "artistic-[0-9.]+"),
    "ofl": ("open font", "(?:sil )?open font", "ofl-[0-9.]+"),
    "ms-pl": ("microsoft public", "microsoft public", "ms-pl"),
    "ms-rl": ("microsoft reciprocal", "microsoft reciprocal", "ms-rl"),
    "python": ("python", "python(?: software foundation)?", "psf-[0-9.]+"),
    "php": ("php", "php", "php-[0-9.]+"),
    "ruby": ("ruby", "ruby", "ruby"),
    "postgresql": ("postgresql", "postgresql", "postgresql"),
    "openssl": ("openssl", "openssl", "openssl"),
    "odbl": ("open database", "open database", "odbl-[0-9.]+"),
    "odc-by": ("open data commons", "open data commons attribution", "odc-by-[0-9.]+"),
    "osl": ("open software", "open software", "osl-[0-9.]+"),
    "afl": ("academic free", "academic free", "afl-[0-9.]+"),
    "qpl": ("q public", "q public", "qpl-[0-9.]+"),
    "zpl": ("zope", "zope public", "zpl-[0-9.]+"),
    "upl": ("universal permissive", "universal permissive", "upl-[0-9.]+"),
    "mulan": ("mulan", "mulan permissive software", "mulanpsl-[0-9.]+"),
    "cecill": ("cecill", "cecill", "cecill-[0-9.]+"),
    "wtfpl": ("wtfpl", "wtfpl", "wtfpl"),
    "ncsa": ("ncsa", "(?:university of illinois/)?ncsa(?: open source)?", "ncsa"),
    "sleepycat": ("sleepycat", "sleepycat", "sleepycat"),
    "unlicense": ("unlicense", "unlicense", "unlicense"),
    "x11": ("x11", "x11", "x11"),
}

#: Further names: label, keyword that must occur, pattern.
OTHER_NAMES = (
    ("lgpl", "library general public", "(?:gnu )?library general public"),
    ("bsd-2-clause", "simplified bsd", "simplified bsd"),
    ("bsd-3-clause", "new bsd", "new bsd"),
    ("bsd-3-clause", "modified bsd", "modified bsd"),
)

#: Creative Commons terms: label, keyword that must occur, pattern.
COMMONS = (
    ("cc-by-nc-nd", "by-nc-nd", "cc[- ]by-nc-nd"),
    ("cc-by-nc-nd", "noncommercial-noderiv", "creative commons attribution-noncommercial-noderiv(?:ative)?s"),
    ("cc-by-nc-sa", "by-nc-sa", "cc[- ]by-nc-sa"),
    ("cc-by-nc-sa", "noncommercial-sharealike", "creative commons attribution-noncommercial-sharealike"),
    ("cc-by-nc", "by-nc", "cc[- ]by-nc"),
    ("cc-by-nc", "attribution-noncommercial", "creative commons attribution-noncommercial"),
    ("cc-by-nd", "by-nd", "cc[- ]by-nd"),
    ("cc-by-nd", "attribution-noderiv", "creative commons attribution-noderiv(?:ative)?s"),
    ("cc-by-sa", "by-sa", "cc[- ]by-sa"),
    ("cc-by-sa", "attribution-sharealike", "creative commons attribution-sharealike"),
    ("cc-by", "cc", "cc[- ]by"),
    ("cc-by", "commons attribution", "creative commons attribution"),
)

#: Sentences that only one license text holds: label, keyword, pattern.
SENTENCES = (
    ("mit", "free of charge", "permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", "with or without fee", "permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose "
                                   "with or without fee"),
    ("bsd", "source and binary", "redistribution and use in source and binary forms"),
    ("zlib", "in no event", "provided 'as-is', without any express or implied warranty\\. in no event"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("cc0", "cc0", "cc0(?: 1\\.0)?(?: universal)?"),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("gpl", "redistribute it", "redistribute it and/or modify it under the terms of the gnu general public license"),
    ("proprietary", "all rights reserved", "all rights reserved"),
)

#: Confidence of a detection by rank: identifier, license sentence, grant, version, name.
CONFIDENCE = (1.0, 0.95, 0.9, 0.8, 0.6)


def _pattern(text: str) -> str:
    """Whole words in any letter case, with any white space, line breaks or comment marks between them."""
    return rf"(?i)(?<!{LETTER})(?:{text.replace(' ', f'(?:{SPACE})')})(?!{LETTER})"


def signature_rules() -> list[tuple[int, str, str, str]]:
    """(rank, label, keyword, pattern) of every rule, best rank first."""
    version = r"(?: (?:version|v\.?))? ?[0-9]+(?:\.[0-9]+)*(?: or later)?"
    grant = r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?"
    found = [(1, label, key, _pattern(text)) for label, key, text in SENTENCES]
    found += [(0, label, "spdx", _pattern(f"spdx-license-identifier: ?{spdx}(?:-only|-or-later)?"))
              for label, (_, _, spdx) in LICENSES.items()]
    names = [(label, key, name) for label, (key, name, _) in LICENSES.items()]
    for label, key, name in (*names, *OTHER_NAMES):
        title = f"{name} licen[sc]e"
        found += [(2, label, key, _pattern(f"{grant}{title}(?:{version})?")),
                  (3, label, key, _pattern(f"{title}{version}")),
                  (4, label, key, _pattern(title))]
    for label, key, terms in COMMONS:
        found += [(2, label, key, _pattern(f"{grant}{terms}(?:{version})?")),
                  (3, label, key, _pattern(f"{terms}{version}")),
                  (4, label, key, _pattern(terms))]
    return sorted(found, key=lambda rule: rule[0])


def _let(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{LETTER}+"))


def _places(text: Column, rule: Column) -> Column:
    """Spans (start, end) of a rule's matches, from the pieces between them."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("found"))
    pieces = F.arrays_zip(F.split(text, rule["pattern"]).alias("gap"),
                          F.regexp_extract_all(text, rule["pattern"], F.lit(0)).alias("hit"))

    def step(state: Column, piece: Column) -> Column:
        first = state["at"] + F.length(piece["gap"])
        last = first + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.array(F.struct(first.alias("start"), last.alias("stop")))
        return F.struct(last.alias("at"), F.when(piece["hit"].isNull(), state["found"])
                        .otherwise(F.concat(state["found"], span)).alias("found"))

    return F.aggregate(pieces, start, step, lambda state: state["found"])


def _detections(text: Column) -> Column:
    """Spans of all rules whose keyword occurs, in reading order, longest and best first."""
    table = F.array(*(F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.lit(key).alias("keyword"),
                               F.lit(pattern).alias("pattern")) for rank, label, key, pattern in signature_rules()))
    low = F.regexp_replace(F.lower(text), SPACE, " ")
    return _let(low, lambda t: F.sort_array(F.flatten(F.transform(
        F.filter(table, lambda rule: F.contains(t, rule["keyword"])),
        lambda rule: F.transform(_places(text, rule), lambda span: F.struct(
            span["start"].alias("start"), (-span["stop"]).alias("minus_stop"),
            rule["rank"].alias("rank"), rule["label"].alias("label")))))))


def _outermost(found: Column) -> Column:
    """Detections that no earlier one of the same or a better rank contains.

    The state holds, for each rank, how far detections up to that rank reach.
    """
    start = F.struct(F.array(*(F.lit(-1) for _ in CONFIDENCE)).alias("reach"),
                     F.expr("cast(array() as array<struct<start:int,stop:int,rank:int,label:string>>)").alias("kept"))

    def step(state: Column, d: Column) -> Column:
        stop = -d["minus_stop"]
        reach = F.transform(state["reach"], lambda x, i: F.when(i >= d["rank"], F.greatest(x, stop)).otherwise(x))
        new = F.array(F.struct(d["start"].alias("start"), stop.alias("stop"), d["rank"].alias("rank"),
                               d["label"].alias("label")))
        inside = F.get(state["reach"], d["rank"]) >= stop
        return F.struct(reach.alias("reach"),
                        F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], new)).alias("kept"))

    return F.aggregate(found, start, step, lambda state: state["kept"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licenses in the whole text of every document.

    ``docs`` needs ``doc_id`` and ``text``.  Words are runs of letters, digits
    and non-ASCII characters; A-Z count as a-z.  Returns per row ``doc_id``,
    ``n_words``, ``n_base`` (places of the base phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, in words from 0, or null),
    ``base_labels`` and ``labels`` (sorted, comma-joined, the latter with what
    the rules find), ``score`` (confidence of the best detection) and
    ``detections`` (start, stop, rank, label; in characters).  Null, empty and
    unlicensed texts have no places, empty labels and score 0.
    """
    gaps = f"{GAP}+"
    phrases = "|".join(phrase.replace(" ", gaps) for phrase in BASE_PHRASES)
    base = f"(?i)(?<!{LETTER})(?:{phrases})(?!{LETTER})"
    text = F.coalesce(F.col("text"), F.lit(""))
    hot = F.col("hot")
    named_cc = F.contains("low", F.lit("cc")) & F.col("low").rlike(f"cc(?:0|{gaps}by)")
    read = (docs.select("doc_id", text.alias("text"), F.lower(text).alias("low"))
            .select("doc_id", "text", _words(F.col("text")).cast("long").alias("n_words"),
                    reduce(or_, (F.contains("low", F.lit(word)) for word in TRIGGERS), named_cc).alias("hot"))
            .select("*", F.when(hot, F.regexp_extract_all("text", F.lit(base), F.lit(0))).alias("hits"),
                    F.when(hot, F.split("text", base)).alias("gaps"),
                    F.when(hot, _let(_detections(F.col("text")), _outermost)).alias("found")))
    own = F.coalesce("found", F.expr("cast(array() as array<struct<start:int,stop:int,rank:int,label:string>>)"))
    kinds = F.array(*(F.struct(F.lit(phrase.split()[0]).alias("word"), F.lit(label).alias("label"))
                      for phrase, label in BASE_PHRASES.items()))
    named = F.transform(F.filter(kinds, lambda kind: F.exists("hits", lambda hit: F.startswith(
        F.lower(hit), kind["word"]))), lambda kind: kind["label"])
    none = F.expr("cast(array() as array<string>)")
    placed = F.size("hits") > 0
    last = F.col("n_words") - _words(F.element_at("gaps", -1)) - _words(F.element_at("hits", -1))
    best = F.array_max(F.transform(F.col("detections"), lambda d: F.get(F.array(*map(F.lit, CONFIDENCE)), d["rank"])))
    return (read.select("doc_id", "n_words", F.when(placed, F.size("hits")).otherwise(0).cast("long").alias("n_base"),
                        F.when(placed, _words(F.element_at("gaps", 1))).cast("long").alias("first_word"),
                        F.when(placed, last).cast("long").alias("last_word"),
                        F.when(placed, named).otherwise(none).alias("base"), own.alias("detections"))
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join(F.array_sort("base"), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_distinct(F.concat(
                        "base", F.transform("detections", lambda d: d["label"])))), ",").alias("labels"),
                    F.greatest(F.coalesce(best, F.lit(0.0)), F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"),
                    "detections"))
