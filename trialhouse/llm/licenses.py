"""License statements in texts: known phrases, and an exact set-similarity join with templates.

A stretch of text matches a template if it holds at least ``CONTAINED`` of the
template's distinct words.  Words are ordered by how often they occur in all the
texts, rarest first.  A match must hold one of a template's first few words (prefix
filter), so common words never start a comparison.  Texts with too few words are passed
over (length filter).  Going on in that order, a comparison ends at the word after which
those left can no longer reach the threshold (positional filter).  What remains is
counted exactly, in one pass.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.graph import read
from trialhouse.llm.words import ALNUM, hash_words, slices, text_buffer, word_hash

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Opening statements of widely used licenses.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2.0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4.0",
    "cc-by-sa": "licensed under the creative commons attribution sharealike license",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license",
}
# Whole license texts and notices.
WHOLE_TEXTS = {
    "apache-2.0-notice": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "bsd-2-clause": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
        INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
        GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
        OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "gpl-notice": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details. You should have received a copy of the GNU General Public License along with this program.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
        "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
        DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
        NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "mit-whole": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}
CONTAINED = 0.8
STRETCH = 1.5  # words of a stretch for each distinct word of the template
ROOM = 1.1  # a stretch holds the whole template, repeated words included, and a tenth more


def hashed(text: str) -> np.ndarray:
    return hash_words(*text_buffer(pa.array([text])), ALNUM)[0]


def word_counts(docs: DataFrame, words: list[int]) -> dict[int, int]:
    """How often each of the given words (hashes) occurs in all texts."""
    wanted = np.sort(np.array(words, np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for part in (part for whole in batches for part in slices(whole, "text")):
            own, _ = hash_words(*text_buffer(part.column("text")), ALNUM)
            at = np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)
            total += np.bincount(at[wanted[at] == own], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(total)], ["word", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r.word & (1 << 64) - 1: r.n for r in rows}


def stretch(words: int, distinct: int) -> int:
    """Length of the stretches compared with a template of so many words."""
    return math.ceil(max(STRETCH * distinct, ROOM * words))


def most_shared(words: list[int], own: dict[int, int], reach: int) -> int:
    """The most distinct words of ``own`` in any ``reach`` consecutive words, in one pass."""
    held, best = Counter(), 0
    for k, word in enumerate(words):
        if k >= reach and words[k - reach] in own:
            held[words[k - reach]] -= 1
            if not held[words[k - reach]]:
                del held[words[k - reach]]
        if word in own:
            held[word] += 1
            best = max(best, len(held))
    return best


class Templates:
    def __init__(self, counts: dict[int, int], texts: dict[str, str]):
        self.starts: dict[int, list[str]] = {}
        self.own: dict[str, tuple[dict[int, int], int, int]] = {}
        for label, text in texts.items():
            words = hashed(text).tolist()
            rare = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
            needed = math.ceil(CONTAINED * len(rare))
            self.own[label] = dict(zip(rare, range(len(rare)))), needed, stretch(len(words), len(rare))
            for word in rare[:len(rare) - needed + 1]:
                self.starts.setdefault(word, []).append(label)
        self.rare = np.sort(np.array(list(self.starts), np.uint64))

    def search(self, words: np.ndarray, places: np.ndarray) -> dict[str, float]:
        """The largest containment of each template, at or over the threshold, given where its rare words stand.

        Stretches that overlap are read together, so repeated rare words cost no more than the text's length.
        """
        parts: dict[str, list[list[int]]] = {}
        for p in places.tolist():
            for label in self.starts[int(words[p])]:
                _, needed, reach = self.own[label]
                if len(words) < needed:
                    continue
                low, high, seen = max(0, p - reach + 1), p + reach, parts.setdefault(label, [])
                if seen and low < seen[-1][1]:
                    seen[-1][1] = high
                else:
                    seen.append([low, high])
        best: dict[str, float] = {}
        for label, seen in parts.items():
            own, needed, reach = self.own[label]
            for low, high in seen:
                near = words[low:high].tolist()
                if self.may_match(set(near), own, needed):
                    shared = most_shared(near, own, reach)
                    if shared >= needed:
                        best[label] = max(best.get(label, 0), shared / len(own))
        return best

    @staticmethod
    def may_match(near: set[int], own: dict[int, int], needed: int) -> bool:
        """Whether the words of ``own``, taken rarest first, can still reach ``needed`` after each that is missing."""
        shared = 0
        for word, place in own.items():
            if word in near:
                shared += 1
            elif shared + len(own) - place - 1 < needed:
                return False
        return True


def license_labels(docs: DataFrame) -> DataFrame:
    """License statements of each row of ``docs``.

    ``doc_id, n_words``; ``n_base``, ``first_word`` and ``last_word``: how many known
    phrases stand in the text, and the first word's place in the first and last of
    them; ``base_labels`` and ``labels``: what the phrases, and templates too, name;
    ``score``: the largest share of a phrase or template that was found.  Null and
    empty texts have no words and no labels.
    """
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    names = [c.split()[0] for c in schema.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = TEMPLATES | WHOLE_TEXTS
    templates = Templates(word_counts(texts, sorted({w for t in known.values() for w in hashed(t).tolist()})), known)
    phrases = [([np.uint64(word_hash(w, ALNUM)) for w in p.split()], label) for p, label in PHRASES.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in slices(whole, "text")):
            words, at = hash_words(*text_buffer(part.column("text")), ALNUM)
            doc = np.repeat(np.arange(part.num_rows), np.diff(at))
            found: dict[int, list[tuple[int, str]]] = {}
            for phrase, label in phrases:
                place = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
                for k, word in enumerate(phrase[1:], 1):
                    place = place[words[place + k] == word]
                for p in place[doc[place] == doc[place + len(phrase) - 1]].tolist():
                    found.setdefault(int(doc[p]), []).append((p - int(at[doc[p]]), label))
            slot = np.minimum(np.searchsorted(templates.rare, words), len(templates.rare) - 1)
            rare = np.flatnonzero(templates.rare[slot] == words)
            where = np.searchsorted(rare, at)
            rows = []
            for r, doc_id in enumerate(part.column("doc_id").to_pylist()):
                base = found.get(r, [])
                more = templates.search(words[at[r]:at[r + 1]], rare[where[r]:where[r + 1]] - at[r]) if where[r] < where[r + 1] else {}
                labels = {label for _, label in base}
                starts = [p for p, _ in base]
                rows.append((doc_id, int(at[r + 1] - at[r]), len(base), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(labels)), ",".join(sorted(labels | set(more))), 1.0 if base else max(more.values(), default=0.0)))
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return texts.mapInArrow(run, schema)


def documents_with_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document."""
    return license_labels(read(spark, folder, "documents"))
