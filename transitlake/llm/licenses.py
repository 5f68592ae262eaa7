"""License wording in documents: fixed phrases, and templates with optional and replaceable parts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from transitlake.llm.words import text_chunks

#: Phrases that name a license wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: [1 | a] Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. [2 | b] Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with"
    " the distribution. "
)
_BSD_ADVERTISING = (
    "[3 | c] All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement: This product includes software developed by {20} "
)
_BSD_NAMES = (
    "[3 | 4 | c | d] [Neither] [the] [name | names] {20} may [not] be used to endorse or promote products derived from this"
    " software without specific prior written permission. "
)
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED [BY {20}] [AS IS | “AS IS” | ‘AS IS’] AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT"
    " LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT"
    " SHALL {20} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT"
    " NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)"
    " HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR"
    " OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu(name: str, version: str) -> str:
    """The notice that files under a GNU license carry."""
    return (
        f"is free software; you can redistribute it and/or modify it under the terms of the GNU {name} License as published by the"
        f" Free Software Foundation, [either] version {version} [of the License] [or (at your option) any later version]"
    )


#: License notices.  Words count as they stand, without case and punctuation.  ``[...]`` may be
#: missing, and ``{n}`` stands for any words, ``n`` at most.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, [Version] 2.0 [(the License); you may not use this {3} except in"
        " compliance with the License. [You may obtain a copy of the License at {8}]]",
    ],
    "mit-notice": [
        "[Released | Licensed] under the [terms of the] MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of {12} to deal in the {3} without"
        " restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
        " and/or sell copies of the {3} and to permit persons to whom the {3} is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice [(including the next paragraph)] shall be included"
        " in all copies or substantial portions of the {3} THE {3} IS PROVIDED [AS IS | “AS IS” | ‘AS IS’] WITHOUT WARRANTY OF"
        " ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR"
        " PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {20} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN"
        " ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {3} OR THE USE OR OTHER DEALINGS"
        " IN THE {3}",
    ],
    "gpl-3.0": [
        "licensed under the [terms of the] GNU General Public License, [as published by the Free Software Foundation,]"
        " [either] version 3 [of the License] [or (at your option) any later version]",
        _gnu("General Public", "3"),
    ],
    "gpl-2.0": [_gnu("General Public", "2")],
    "lgpl-2.1": [_gnu("Lesser General Public", "2.1")],
    "lgpl-3.0": [_gnu("Lesser General Public", "3")],
    "agpl-3.0": [_gnu("Affero General Public", "3")],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, [v. | version] 2.0",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED"
        " [AS IS | “AS IS” | ‘AS IS’] AND {20} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED"
        " WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {20} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR"
        " CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF"
        " CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "cc-by-nc-4.0": [
        f"licensed under [a | the] [Creative Commons] [CC] {terms} 4.0 [International] [Public] [License]"
        for terms in ("BY-NC", "Attribution-NonCommercial", "Attribution-Non-Commercial")
    ],
    "bsd-2-clause": [_BSD_START + _BSD_END],
    "bsd-3-clause": [_BSD_START + _BSD_NAMES + _BSD_END],
    "bsd-4-clause": [_BSD_START + _BSD_ADVERTISING + _BSD_NAMES + _BSD_END],
}

# Bytes of words: digits, lower-cased letters and everything beyond ASCII.
_WORD = bytes(b if chr(b).isdigit() or b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD).split()


class Template:
    """An automaton over words.  State ``i`` moves to ``i + 1`` on its word, or on any word if that is None."""

    def __init__(self, markup: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, set[int]] = {}
        runs: list[list[bytes]] = [[]]
        opened: list[tuple[int, list[int]]] = []  # where an optional part starts, and where its alternatives end
        for token in _tokens(markup):
            if token == "[":
                opened.append((len(self.words), []))
            elif token == "|":
                # an alternative ends with a state that only a skip leaves
                opened[-1][1].append(len(self.words))
                self.words.append(b"")
                self.skips.setdefault(opened[-1][0], set()).add(len(self.words))
            elif token == "]":
                start, ends = opened.pop()
                for state in [start, *ends]:
                    self.skips.setdefault(state, set()).add(len(self.words))
            elif token[0] == "{":
                for _ in range(int(token[1:-1])):
                    self.skips.setdefault(len(self.words), set()).add(len(self.words) + 1)
                    self.words.append(None)
            else:
                self.words += words_of(token)
                if not opened:
                    runs[-1] += words_of(token)
                    continue
            runs.append([])
        # every match holds this run of mandatory words, so other texts need no closer look
        self.needed = b" " + b" ".join(max(runs, key=lambda run: sum(map(len, run)))) + b" "
        self.start = self._reached({0})
        self.first = {self.words[state] for state in self.start if state < len(self.words)}

    def _reached(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for after in self.skips.get(todo.pop(), ()):
                if after not in states:
                    states.add(after)
                    todo.append(after)
        return states

    def match(self, words: list[bytes], start: int) -> int:
        """Where the longest match from word ``start`` ends, or ``start`` if there is none."""
        states, end = self.start, start
        for i in range(start, len(words)):
            states = self._reached({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, words[i])})
            if not states:
                break
            if len(self.words) in states:
                end = i + 1
        return end


def _tokens(markup: str) -> list[str]:
    for mark in "[]|":
        markup = markup.replace(mark, f" {mark} ")
    return markup.split()


@cache
def _templates() -> list[tuple[str, Template]]:
    return [(label, Template(markup)) for label, notices in TEMPLATES.items() for markup in notices]


def _denied(words: list[bytes], start: int) -> bool:
    """Whether the words before a notice deny it: "not", "never" or "not be" stand there."""
    before = words[max(start - 2, 0):start]
    return before[-1:] in ([b"not"], [b"never"]) or before == [b"not", b"be"]


def find_licenses(text: str) -> tuple[int, list[tuple[str, str, int, int]]]:
    """The number of words, and ``(kind, label, first word, word after the last)`` of each license place."""
    words = words_of(text)
    line = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at, counted, first = line.find(wanted), 0, 0
        while at >= 0:
            first += line.count(b" ", counted, at)
            counted = at
            found.append(("phrase", label, first, first + wanted.count(b" ") - 1))
            at = line.find(wanted, at + 1)
    for label, template in _templates():
        if template.needed in line:
            past = 0
            for i, word in enumerate(words):
                if i >= past and (word in template.first or None in template.first):
                    end = template.match(words, i)
                    if end > i:
                        if not _denied(words, i):
                            found.append(("template", label, i, end))
                        past = end
    return len(words), found


def license_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, places)``: every place in the whole text that names or grants a license.

    ``places`` holds ``kind`` (``phrase`` or ``template``), ``label``, ``first`` and ``past``,
    the numbers of the place's first word and of the word after it, from 0.  A template is
    accepted only if all its mandatory wording is there in order, and not if "not" or "never" stands
    before it.  Places may overlap.
    Null and empty texts have no words and no places.  Repeated rows each give a row;
    other columns are ignored.
    """
    place = pa.struct([("kind", pa.string()), ("label", pa.string()), ("first", pa.int64()), ("past", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_chunks(batch.column(0), batch.column(1)):
                counts, places = zip(*(find_licenses(text or "") for text in texts.to_pylist()), strict=True)
                places = [[dict(zip(("kind", "label", "first", "past"), p, strict=True)) for p in found] for found in places]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), pa.array(places, pa.list_(place))], [id_col, "n_words", "places"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_words long, places array<struct<kind:string,label:string,first:long,past:long>>")
