"""Licence scan by a positional index of rare words.

Templates are passages of licence texts. The index lists each under several of
its rarest words, with their places in the passage. The rare words of a text
fetch these postings, and each posting says where in the text the passage would
start. Where enough of them agree, the passage's key phrase is verified at its
place. So a licence is known by any of its paragraphs, and neither by its words
in another order nor by a few words that changed.

Short phrases that name a licence are looked up by their rarest word and
verified whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: ASCII other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Key phrase, label, and how surely the phrase alone grants or names a licence.
BASE_TEMPLATES = [
    ("cc by", "cc-by", 0.9),
    ("general public license", "gpl", 0.9),
    ("all rights reserved", "reserved", 0.7),
]
TEMPLATES = [
    ("cc by nc", "cc-by-nc", 0.9),
    ("cc by sa", "cc-by-sa", 0.9),
    ("cc by nd", "cc-by-nd", 0.9),
    ("creative commons attribution", "cc-by", 0.9),
    ("gnu general public license version 2", "gpl-2.0", 0.95),
    ("gnu general public license version 3", "gpl-3.0", 0.95),
    ("gnu lesser general public license", "lgpl", 0.95),
    ("gnu affero general public license", "agpl", 0.95),
    ("apache license version 2 0", "apache-2.0", 0.95),
    ("mit license", "mit", 0.9),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 0.95),
    ("redistribution and use in source and binary forms with or without modification", "bsd", 0.95),
    ("permission to use copy modify and or distribute this software for any purpose", "isc", 0.95),
    ("mozilla public license", "mpl", 0.9),
    ("this is free and unencumbered software released into the public domain", "unlicense", 0.95),
]


class Passage(NamedTuple):
    """A paragraph of a licence, and the phrase in it without which it is something else."""

    label: str
    key: str
    text: str


#: Wording of common licences, as their authors publish it.
PASSAGES = [
    Passage("mit", "to deal in the software without restriction", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    Passage("mit", "shall be included in all copies or substantial portions of the software", """
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""),
    Passage("mit", "the software is provided as is without warranty of any kind express or implied", """
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
        IN THE SOFTWARE."""),
    Passage("bsd", "must retain the above copyright notice this list of conditions", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer."""),
    Passage("bsd", "must reproduce the above copyright notice this list of conditions", """
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution."""),
    Passage("bsd", "procurement of substitute goods or services", """
        IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
        LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY"""),
    Passage("apache-2.0", "except in compliance with the license", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    Passage("apache-2.0", "distributed on an as is basis", """
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    Passage("gpl", "under the terms of the gnu general public license", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version."""),
    Passage("isc", "disclaims all warranties with regard to this software", """
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS"""),
    Passage("mpl", "subject to the terms of the mozilla public license", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    Passage("unlicense", "free to copy modify publish use compile sell or distribute", """
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
        form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
]

#: Rare words that the index holds of each passage, and how many of them must agree on its place.
INDEXED_WORDS, AGREEING_WORDS = 8, 3
#: How surely a passage grants its licence.
PASSAGE_SURE = 0.95


def passage_index(passages: list[Passage]) -> dict[str, list[tuple[int, int]]]:
    """Postings (passage, place) of each passage's words of highest inverse document frequency, longer ones first."""
    texts = [[w for w in re.split(BETWEEN, p.text.lower()) if w] for p in passages]
    seen = Counter(w for words in texts for w in set(words))
    index: dict[str, list[tuple[int, int]]] = {}
    for number, words in enumerate(texts):
        once = [i for i, w in enumerate(words) if words.count(w) == 1]
        for place in sorted(once, key=lambda i: (seen[words[i]], -len(words[i]), i))[:INDEXED_WORDS]:
            index.setdefault(words[place], []).append((number, place))
    return index


def _passages(words: str, places: str, passages: list[Passage], index: dict[str, list[tuple[int, int]]]) -> Column:
    """Labels of the passages that a text holds, from the ``places`` of its rare ``words``."""
    postings = F.create_map(*[
        part for word, found in index.items()
        for part in (F.lit(word), F.array(*[F.struct(F.lit(n).alias("passage"), F.lit(at).alias("at")) for n, at in found]))
    ])
    starts = F.array_sort(F.flatten(F.transform(places, lambda i: F.transform(
        F.element_at(postings, F.get(words, i)), lambda p: F.struct(p["passage"].alias("passage"), (i - p["at"]).alias("start"))
    ))))
    # In sorted order, equal starts stand together.
    reach = AGREEING_WORDS - 1
    agreed = F.array_distinct(F.filter(starts, lambda s, k: s == F.get(starts, k + reach)))
    keys = []
    for passage in passages:
        text, key = (re.split(BETWEEN, t.lower().strip()) for t in (passage.text, passage.key))
        at = next(i for i in range(len(text)) if text[i : i + len(key)] == key)
        keys.append(F.struct(F.lit(passage.label).alias("label"), F.lit(at).alias("at"), F.array(*map(F.lit, key)).alias("key")))

    def holds_key(start: Column) -> Column:
        key = F.get(F.array(*keys), start["passage"])
        first = start["start"] + key["at"]
        return (first >= 0) & (F.slice(words, F.greatest(first, F.lit(0)) + 1, F.size(key["key"])) == key["key"])

    return F.transform(F.filter(agreed, holds_key), lambda s: F.get(F.array(*keys), s["passage"])["label"])


def build_index(templates: list[tuple[str, str, float, bool]]) -> dict[str, list[tuple]]:
    """Postings by each phrase's word of highest inverse document frequency among the templates."""
    phrases = [(text.split(), *rest) for text, *rest in templates]
    seen = Counter(w for words, *_ in phrases for w in set(words))
    index: dict[str, list[tuple]] = {}
    for words, label, sure, base in phrases:
        idf = [math.log(len(phrases) / seen[w]) for w in words]
        first, second = sorted(range(len(words)), key=lambda i: (-idf[i], -len(words[i]), i))[:2]
        index.setdefault(words[first], []).append((first, words[second], second, words, label, sure, base))
    return index


def _literal(index: dict[str, list[tuple]]) -> Column:
    names = ("at", "second", "second_at", "phrase", "label", "sure", "base")
    entries = []
    for word, postings in index.items():
        rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, p, strict=True)]) for p in postings]
        entries += [F.lit(word), F.array(*rows)]
    return F.create_map(*entries)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Find passages of licences, and phrases that name one, in each whole text.

    Letters A-Z count as lower case, and words are runs of ASCII letters,
    digits and non-ASCII characters. Returns, per row, ``doc_id``, ``n_words``,
    ``n_base`` (places of the base phrases), ``first_word`` and ``last_word``
    (the first and last of those places, in words from 0, else null),
    ``base_labels`` and ``labels`` (distinct, sorted, joined by commas, '' if
    none) and ``score``, the probability that the text names a licence. A null
    text counts as empty. Other columns are not read.
    """
    index = build_index([(*t, True) for t in BASE_TEMPLATES] + [(*t, False) for t in TEMPLATES])
    text = F.lower(F.coalesce("text", F.lit("")))
    words = docs.select("doc_id", F.filter(F.split(text, BETWEEN), lambda w: w != "").alias("words"))
    wording = passage_index(PASSAGES)

    def places_of(rare: dict) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).isin(*rare))
        some = F.arrays_overlap("words", F.array(*map(F.lit, rare)))
        return F.when(some, places).otherwise(F.array().cast("array<int>"))

    looked_up = words.select("doc_id", "words", places_of(index).alias("rare"), places_of(wording).alias("wording"))
    postings = _literal(index)

    def verified(place: Column, posting: Column) -> Column:
        start = place - posting["at"]
        return (
            (start >= 0)
            & (F.get("words", start + posting["second_at"]) == posting["second"])
            & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size(posting["phrase"])) == posting["phrase"])
        )

    found = F.flatten(
        F.transform(
            "rare",
            lambda place: F.transform(
                F.filter(F.element_at(postings, F.get("words", place)), lambda p: verified(place, p)),
                lambda p: F.struct((place - p["at"]).cast("long").alias("start"), p["label"], p["sure"], p["base"]),
            ),
        )
    )
    passages = F.when(F.size("wording") >= AGREEING_WORDS, _passages("words", "wording", PASSAGES, wording)).otherwise(
        F.array().cast("array<string>")
    )
    matched = looked_up.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found"), passages.alias("passages"))
    base = F.filter("found", lambda m: m["base"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found)), ",")

    def named(matches: Column) -> Column:
        return F.transform(matches, lambda m: m["label"])

    by_phrase = F.transform("found", lambda m: F.struct(m["label"].alias("label"), m["sure"].alias("sure")))
    by_passage = F.transform("passages", lambda p: F.struct(p.alias("label"), F.lit(PASSAGE_SURE).alias("sure")))
    sure = F.array_union(by_phrase, by_passage)
    doubt = F.aggregate(sure, F.lit(1.0), lambda left, m: left * (1 - m["sure"]))
    return matched.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["start"])).alias("last_word"),
        labels(named(base)).alias("base_labels"),
        labels(F.concat(named(F.col("found")), "passages")).alias("labels"),
        (1 - doubt).alias("score"),
    )
