"""License scan: which software and content licenses a text names.

Every license has names and short forms written out below; sentence patterns such
as "licensed under the ..." turn them into several hundred regular expressions.
Passages of license texts have rules of their own, and identifiers are looked up.
A keyword of each rule gates it: one pass of an Aho-Corasick automaton finds the
keywords that a text holds, and only their rules run. Where findings overlap, the
rule with higher priority wins and findings that lie inside it are dropped, so
"GNU Lesser General Public License" isn't also reported as the GPL.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quarterbook.llm.text import (
    FOLDED_WORDS, Block, add_text_columns, read_corpus, span_codes, spans_sum, text_of_rows, word_spans,
)

# Label: names by which texts call the license. Names are regular expressions
# over lower-case text; a blank stands for any white space.
LICENSES = {
    "0bsd": ["zero[- ]clause bsd", "bsd zero[- ]clause", "0bsd"],
    "afl": ["academic free license"],
    "agpl": ["affero general public license", "gnu agpl", "agpl ?v?3"],
    "apache": ["apache license", "apache software license", "apache[- ]2\\.0"],
    "artistic": ["artistic license", "artistic[- ]2\\.0"],
    "bsd": ["bsd license", "bsd[- ][234][- ]clause", "[234][- ]clause bsd", "modified bsd", "simplified bsd"],
    "bsl": ["boost software license", "bsl[- ]1\\.0"],
    "busl": ["business source license", "busl[- ]1\\.1"],
    "cc-by": ["creative commons attribution", "cc[- ]by(?![- ](?:nc|nd|sa))"],
    "cc-by-nc": ["creative commons attribution[- ]noncommercial", "cc[- ]by[- ]nc(?![- ](?:nd|sa))"],
    "cc-by-nc-nd": ["creative commons attribution[- ]noncommercial[- ]noderiv\\w*", "cc[- ]by[- ]nc[- ]nd"],
    "cc-by-nc-sa": ["creative commons attribution[- ]noncommercial[- ]sharealike", "cc[- ]by[- ]nc[- ]sa"],
    "cc-by-nd": ["creative commons attribution[- ]noderiv\\w*", "cc[- ]by[- ]nd"],
    "cc-by-sa": ["creative commons attribution[- ]sharealike", "cc[- ]by[- ]sa"],
    "cc0": ["cc0", "creative commons zero"],
    "cddl": ["common development and distribution license", "cddl"],
    "cecill": ["cecill"],
    "cpl": ["common public license"],
    "ecl": ["educational community license"],
    "epl": ["eclipse public license", "epl[- ][12]\\.0"],
    "eupl": ["european union public licen[cs]e", "eupl"],
    "fdl": ["free documentation license", "gnu fdl", "gfdl"],
    "gpl": ["general public license", "gnu gpl", "gpl ?v?[23]"],
    "isc": ["isc license"],
    "lgpl": ["lesser general public license", "library general public license", "gnu lgpl", "lgpl ?v?[23]"],
    "mit": ["mit license", "mit/x11", "x11 license", "expat license"],
    "mpl": ["mozilla public license", "mpl[- ][12]\\.[01]"],
    "ms-pl": ["microsoft public license", "ms-pl"],
    "ms-rl": ["microsoft reciprocal license", "ms-rl"],
    "mulan": ["mulan psl", "mulan permissive software license"],
    "ncsa": ["university of illinois/ncsa", "ncsa open source license"],
    "odbl": ["open database license", "odbl"],
    "odc-by": ["open data commons attribution license", "odc[- ]by"],
    "ofl": ["open font license", "sil ofl"],
    "osl": ["open software license"],
    "php": ["php license"],
    "postgresql": ["postgresql license"],
    "public-domain": ["public domain"],
    "python": ["python software foundation license", "psf license"],
    "sspl": ["server side public license", "sspl"],
    "unlicense": ["the unlicense", "unlicense\\.org"],
    "upl": ["universal permissive license"],
    "wtfpl": ["do what the fuck you want to", "wtfpl"],
    "zlib": ["zlib license", "zlib/libpng"],
    "zpl": ["zope public license"],
}
# What may stand around a name, with the priority and the confidence of such a finding.
SENTENCES = [
    (r"spdx-license-identifier: ?(?:{name})", 4, 1.0),
    (r"(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?(?:version \S+ of )?(?:the )?(?:gnu )?(?:{name})(?:,? v(?:ersion)? ?[\d.]*\d)?", 3, 0.95),
    (r"(?:under|see|per) (?:the )?(?:terms of )?(?:the )?(?:gnu )?(?:{name})", 2, 0.8),
    (r"(?:gnu )?(?:{name})", 1, 0.6),
]
# Passages of the licenses' own texts and notices: label, keyword, priority, confidence and
# pattern. A blank stands for white space and comment marks. A text that begins like
# another license's has the higher priority, and its passage is the longer one.
PASSAGES = [
    ("mit", "hereby", 5, 0.9, r"permission is hereby granted, free of charge(?:, to any person obtaining a copy)?"),
    ("mit", "restriction", 5, 0.9, r"to deal in the software without restriction"),
    ("bsl", "hereby", 6, 0.95, r"permission is hereby granted, free of charge, to any person or organization obtaining a copy"),
    ("ofl", "hereby", 6, 0.95, r"permission is hereby granted, free of charge, to any person obtaining a copy of the font software"),
    ("ncsa", "hereby", 6, 0.95, r"permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files \(the .software.\), to deal with the software"),
    ("isc", "hereby", 5, 0.9, r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted(?!, provided)"),
    ("isc", "hereby", 6, 0.95, r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, provided"),
    ("0bsd", "hereby", 6, 0.95, r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted\. the software is provided"),
    ("postgresql", "agreement", 5, 0.9, r"permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement"),
    ("bsd", "redistribution", 5, 0.9, r"redistribution and use in source and binary forms"),
    ("bsd", "redistributions", 5, 0.8, r"redistributions (?:of source code|in binary form) must (?:retain|reproduce) the above copyright notice"),
    ("apache", "compliance", 5, 0.9, r"you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", 5, 0.9, r"you can redistribute it and/or modify it under the terms of (?:version \d of )?the gnu general public license"),
    ("lgpl", "redistribute", 5, 0.9, r"you can redistribute it and/or modify it under the terms of (?:version [\d.]+ of )?the gnu (?:lesser|library) general public license"),
    ("agpl", "redistribute", 5, 0.9, r"you can redistribute it and/or modify it under the terms of (?:version \d of )?the gnu affero general public license"),
    ("mpl", "mozilla", 5, 0.9, r"this source code form is subject to the terms of the mozilla public license"),
    ("fdl", "documentation", 5, 0.9, r"permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation license"),
    ("zlib", "as-is", 5, 0.9, r"this software is provided 'as-is', without any express or implied warranty"),
    ("unlicense", "unencumbered", 5, 0.95, r"this is free and unencumbered software released into the public domain"),
    ("epl", "accompanying", 5, 0.9, r"the accompanying program is provided under the terms of this eclipse public license"),
    ("cddl", "distribution", 5, 0.9, r"the contents of this file are subject to the terms of the common development and distribution license"),
]
# SPDX identifiers, and short names in use beside them. "-only", "-or-later" and "+" may follow.
IDENTIFIERS = {
    "0bsd": "0bsd", "afl": "afl-1.1 afl-1.2 afl-2.0 afl-2.1 afl-3.0", "agpl": "agpl-1.0 agpl-3.0 agpl agplv3",
    "apache": "apache-1.0 apache-1.1 apache-2.0 apache", "artistic": "artistic-1.0 artistic-1.0-perl artistic-1.0-cl8 artistic-2.0",
    "bsd": "bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-2-clause-views bsd-3-clause bsd-3-clause-clear bsd-3-clause-lbnl bsd-4-clause bsd-4-clause-uc bsd",
    "bsl": "bsl-1.0", "busl": "busl-1.1", "cc-by": "cc-by-1.0 cc-by-2.0 cc-by-2.5 cc-by-3.0 cc-by-4.0",
    "cc-by-nc": "cc-by-nc-1.0 cc-by-nc-2.0 cc-by-nc-2.5 cc-by-nc-3.0 cc-by-nc-4.0",
    "cc-by-nc-nd": "cc-by-nc-nd-1.0 cc-by-nc-nd-2.0 cc-by-nc-nd-2.5 cc-by-nc-nd-3.0 cc-by-nc-nd-4.0",
    "cc-by-nc-sa": "cc-by-nc-sa-1.0 cc-by-nc-sa-2.0 cc-by-nc-sa-2.5 cc-by-nc-sa-3.0 cc-by-nc-sa-4.0",
    "cc-by-nd": "cc-by-nd-1.0 cc-by-nd-2.0 cc-by-nd-2.5 cc-by-nd-3.0 cc-by-nd-4.0",
    "cc-by-sa": "cc-by-sa-1.0 cc-by-sa-2.0 cc-by-sa-2.5 cc-by-sa-3.0 cc-by-sa-4.0", "cc0": "cc0-1.0 cc0",
    "cddl": "cddl-1.0 cddl-1.1 cddl", "cecill": "cecill-1.0 cecill-1.1 cecill-2.0 cecill-2.1 cecill-b cecill-c", "cpl": "cpl-1.0",
    "ecl": "ecl-1.0 ecl-2.0", "epl": "epl-1.0 epl-2.0 epl", "eupl": "eupl-1.0 eupl-1.1 eupl-1.2 eupl", "fdl": "gfdl-1.1 gfdl-1.2 gfdl-1.3 gfdl",
    "gpl": "gpl-1.0 gpl-2.0 gpl-3.0 gpl gplv2 gplv3", "isc": "isc", "lgpl": "lgpl-2.0 lgpl-2.1 lgpl-3.0 lgpl lgplv2 lgplv2.1 lgplv3",
    "mit": "mit mit-0 x11", "mpl": "mpl-1.0 mpl-1.1 mpl-2.0 mpl", "ms-pl": "ms-pl", "ms-rl": "ms-rl", "mulan": "mulanpsl-1.0 mulanpsl-2.0",
    "ncsa": "ncsa", "odbl": "odbl-1.0", "odc-by": "odc-by-1.0", "ofl": "ofl-1.0 ofl-1.1", "osl": "osl-1.0 osl-2.0 osl-2.1 osl-3.0",
    "php": "php-3.0 php-3.01", "postgresql": "postgresql", "python": "psf-2.0 python-2.0", "sspl": "sspl-1.0", "unlicense": "unlicense",
    "upl": "upl-1.0", "wtfpl": "wtfpl", "zlib": "zlib zlib-acknowledgement", "zpl": "zpl-1.1 zpl-2.0 zpl-2.1",
}
# What stands before identifiers, and what may join several of them.
DECLARES = r"spdx-license-identifier:|\blicen[cs]e[\"']?\s*[:=]|\b(?:licen[cs]ed|released|distributed)\s+under\b(?:\s+the\b)?(?:\s+terms\s+of\b(?:\s+the\b)?)?"
JOINS = r"[\s\"'()\[\],/]*(?:\b(?:and|or|with)\b[\s\"'()\[\]]*)*"
# Phrases whose plain occurrence always counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    priority: int
    confidence: float


@lru_cache(maxsize=1)
def signature_rules() -> tuple[tuple[Rule, ...], ahocorasick.Automaton, str]:
    """All rules, the automaton from keyword to the rules it opens, and one pattern of all that opens a search.

    A rule's keyword is the longest run of plain characters in its license name.
    """
    rules, by_keyword = [], {}
    for label, names in LICENSES.items():
        for name in names:
            plain = re.split(r"\(.*|\[[^]]*\]\??|\\.|.\?|[ ./*+]", name)
            keyword = max(plain, key=len)
            for sentence, priority, confidence in SENTENCES:
                pattern = sentence.replace("{name}", name).replace(" ?", r"\s*").replace("[- ]", r"[-\s]+").replace(" ", r"\s+")
                by_keyword.setdefault(keyword, []).append(len(rules))
                rules.append(Rule(label, re.compile(r"(?<!\w)" + pattern + r"(?!\w)"), priority, confidence))
    for label, keyword, priority, confidence, passage in PASSAGES:
        by_keyword.setdefault(keyword, []).append(len(rules))
        rules.append(Rule(label, re.compile(r"(?<!\w)" + passage.replace(" ", r"[\s*#/;%!>|]+")), priority, confidence))
    automaton = ahocorasick.Automaton()
    for keyword, opened in by_keyword.items():
        automaton.add_word(keyword, opened)
    automaton.make_automaton()
    return tuple(rules), automaton, "|".join([*(re.escape(k) for k in sorted(by_keyword)), DECLARES])


class Finding(NamedTuple):
    start: int
    end: int
    label: str
    priority: int
    confidence: float


@lru_cache(maxsize=1)
def _declarations() -> tuple[re.Pattern, re.Pattern, re.Pattern, dict[str, str]]:
    labels = {name: label for label, names in IDENTIFIERS.items() for name in names.split()}
    return re.compile(DECLARES), re.compile(JOINS), re.compile(r"[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?"), labels


def declared_licenses(text: str) -> list[Finding]:
    """Licenses given by identifier, as in "SPDX-License-Identifier: MIT OR Apache-2.0", in lower-case text."""
    declares, joins, word, labels = _declarations()
    found = []
    for start in declares.finditer(text):
        at = start.end()
        while name := word.match(text, joins.match(text, at).end()):
            at = name.end()
            label = labels.get(re.sub(r"(?:-only|-or-later|\+)$", "", name[0]))
            if label:
                found.append(Finding(name.start(), at, label, 4, 1.0 if start[0].startswith("spdx") else 0.9))
            elif "exception" not in name[0]:
                break
    return found


def find_licenses(text: str) -> list[Finding]:
    """The findings in ``text`` that no better one contains, in text order."""
    rules, automaton, _ = signature_rules()
    text = text.lower()
    opened = {k for _, found in automaton.iter(text) for k in found}
    found = [Finding(m.start(), m.end(), rules[k].label, rules[k].priority, rules[k].confidence)
             for k in sorted(opened) for m in rules[k].pattern.finditer(text)] + declared_licenses(text)
    return not_contained(found)


def not_contained(found: list[Finding]) -> list[Finding]:
    """The findings that none of a higher priority, or longer of the same, contains; in text order.

    Of the spans kept so far, only those that no other contains are looked at. Sorted by
    start they are also sorted by end, so one of them decides.
    """
    # Longer and more important first; ties go to the first label.
    found = sorted(found, key=lambda f: (-f.priority, f.start - f.end, f.start, f.label))
    kept, starts, ends = [], [], []
    for f in found:
        at = bisect_right(starts, f.start)
        if at and ends[at - 1] >= f.end:
            continue
        kept.append(f)
        first, last = bisect_left(starts, f.start), bisect_right(ends, f.end)
        starts[first:max(first, last)], ends[first:max(first, last)] = [f.start], [f.end]
    return sorted(kept)


def scan(block: Block) -> list:
    """Per text: words, phrase places with first and last word, labels and the best confidence."""
    starts, ends, bounds = word_spans(block, FOLDED_WORDS)
    codes = span_codes(block.data, FOLDED_WORDS, starts, ends)
    texts = text_of_rows(bounds)
    hit = np.zeros(len(codes), bool)
    labels = [set() for _ in range(len(block))]
    for phrase, label in PHRASES.items():
        spelled = np.frombuffer(phrase.encode(), np.uint8)
        words = word_spans(Block(spelled, np.array([0, len(spelled)]), np.zeros(1, bool)), FOLDED_WORDS)[:2]
        wanted = span_codes(spelled, FOLDED_WORDS, *words)
        at = np.flatnonzero(codes[: max(0, len(codes) - len(wanted) + 1)] == wanted[0])
        for k in range(1, len(wanted)):
            at = at[codes[at + k] == wanted[k]]
        at = at[texts[at] == texts[at + len(wanted) - 1]]
        hit[at] = True
        for text in texts[at]:
            labels[text].add(label)
    places = np.flatnonzero(hit)
    n_base = spans_sum(hit, bounds[:-1], bounds[1:])
    first = np.searchsorted(places, bounds[:-1])
    any_place = n_base > 0
    padded = np.append(places, 0)
    first_word = padded[np.minimum(first, len(places))] - bounds[:-1]
    last_word = padded[np.maximum(first + n_base - 1, 0)] - bounds[:-1]
    base = [",".join(sorted(x)) for x in labels]

    score = np.where(any_place, 0.6, 0.0)
    strings = pa.LargeStringArray.from_buffers(
        len(block), pa.py_buffer(np.ascontiguousarray(block.offsets)), pa.py_buffer(np.ascontiguousarray(block.data)))
    candidates = pc.match_substring_regex(strings, signature_rules()[2], ignore_case=True)
    for k in np.flatnonzero(candidates.to_numpy(zero_copy_only=False)):
        for f in find_licenses(strings[k].as_py()):
            labels[k].add(f.label)
            score[k] = max(score[k], f.confidence)
    return [np.diff(bounds), n_base, pa.array(first_word, mask=~any_place), pa.array(last_word, mask=~any_place),
            base, [",".join(sorted(x)) for x in labels], score]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License findings for every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the plain
    phrases; ``labels`` adds what the rules find. Null texts count as empty; a text
    without a license has empty labels, null word places and score 0.
    """
    return add_text_columns(docs, scan, "n_words long, n_base long, first_word long, last_word long, "
                            "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Query: the licenses that every document names."""
    return scan_licenses(read_corpus(spark, folder))
