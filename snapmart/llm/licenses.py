"""Find license notices by how well a known text helps to compress them.

Each sentence that may be a notice, over wrapped lines, is compressed alone and
with every template as a raw zstandard dictionary. The template that saves most
names the license, if few words and no number differ in the part of the sentence
that follows it, and neither names another version or relative of the license. A
part of a sentence must hold the license's name and version, or follow the
template for long. Sentences of one license that follow each other are one notice.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import strings

#: Notices by SPDX identifier, as their licenses word them.
TEMPLATES = {
    "MIT": "Released under the MIT License. Licensed under the MIT license. This project is licensed under the terms of the MIT license. "
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "Apache-2.0": "Licensed under Apache 2.0. Licensed under the Apache License, Version 2.0. Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2. This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3. This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3. This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1. This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License. Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "CC-BY-4.0": "Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work. CC0 1.0 Universal Public Domain Dedication.",
}
#: Licenses that consist of another one's text and more.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}
#: How a license is named, with its version, in lower-case words, beside its identifier.
NAMES = {
    "MIT": r"mit licen[cs]e",
    "Apache-2.0": r"apache licen[cs]e version 2(\.0)?",
    "GPL-3.0": r"general public licen[cs]e version 3(\.0)?",
    "GPL-2.0": r"general public licen[cs]e version 2(\.0)?",
    "AGPL-3.0": r"affero general public licen[cs]e version 3(\.0)?",
    "LGPL-3.0": r"lesser general public licen[cs]e version 3(\.0)?",
    "LGPL-2.1": r"lesser general public licen[cs]e version 2\.1",
    "BSD-2-Clause": r"bsd 2-clause licen[cs]e",
    "BSD-3-Clause": r"bsd 3-clause licen[cs]e",
    "MPL-2.0": r"mozilla public licen[cs]e v(ersion)? 2\.0",
    "CC-BY-4.0": r"cc by 4\.0|attribution 4\.0",
    "CC-BY-SA-4.0": r"cc by-sa 4\.0|attribution-sharealike 4\.0",
    "CC-BY-NC-4.0": r"cc by-nc 4\.0|attribution-noncommercial 4\.0",
    "CC0-1.0": r"cc0 1\.0",
}
#: Words that a part of a line follows a template for at least: with the license's name in it, and without.
SHORT, LONG = 4, 12
#: Words shortly before a notice that deny it.
DENIED = {"not", "never", "longer", "isn", "without"}
#: What a text must hold, in any case, for its lines to be candidates.
HINTS = "licen[cs]e|permission is hereby|redistribut|copyright|public license|creative commons"
_HINT = re.compile(HINTS, re.IGNORECASE)
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Between sentences; a number after a full stop is a version or the like.
SENTENCE = re.compile(r"(?<=[.!?])\s+(?=[^\d\s])")
#: The end of a line that goes on in the next one: it is long, and no sentence ends there.
WRAP = re.compile(r"(?<=[^\n]{40})(?<=[^\s.!?:])[ \t\r]*\n(?=[ \t#*/;-]*[\w(])")
#: The word before a license's identifier where programs state it.
TAG = "spdx-license-identifier"
#: What tells relatives of a license apart, in words joined by spaces.
RELATIVES = re.compile(r"(?:(affero|lesser|library) )?general public")
VERSIONS = re.compile(r"\bv(?:ersion)? (\d+(?:\.\d+)*?)(?:\.0)?(?![\w.])")
#: Says which versions of a license are meant, after its identifier.
LATER = re.compile(r"(?<=\d)(?:-or-later|-only|\+)(?!\w)", re.IGNORECASE)
#: The largest share of a notice's words that may differ from the template's.
DIFFERENT = 0.2
#: Characters of a block; a longer line is taken in such parts, cut between sentences.
BLOCK = 2000


def words_of(text: str) -> list[str]:
    return WORD.findall(LATER.sub("", text.lower()))


@functools.lru_cache(maxsize=4)
def _dictionaries(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, list[str], zstandard.ZstdCompressor]]:
    made = []
    for name, text in templates:
        text = f"SPDX-License-Identifier: {name}. Licensed under the {name} license. {text}".lower()
        known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        made.append((name, words_of(text), zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)))
    return made


def other_license(words: list[str], template: list[str]) -> bool:
    """Whether the words name only versions or relatives of a license that the template doesn't name."""
    block, known = " ".join(words), " ".join(template)
    return any((told := set(p.findall(block))) and (meant := set(p.findall(known))) and told.isdisjoint(meant) for p in (RELATIVES, VERSIONS))


def differences(words: list[str], template: list[str], name: str, different: float) -> tuple[list[str], list[str]] | None:
    """(added, missing) words of the part of a block that follows the template, or None if no part does.

    The whole block is tried first, then its parts between two runs of common words, the one with most common words first.
    """
    runs = [m for m in SequenceMatcher(None, template, words, autojunk=False).get_matching_blocks() if m.size]
    spans = []
    for i in range(len(runs)):
        added: list[str] = []
        missing: list[str] = []
        common = 0
        for j in range(i, len(runs)):
            if j > i:
                before = runs[j - 1]
                added = added + words[before.b + before.size : runs[j].b]
                missing = missing + template[before.a + before.size : runs[j].a]
            common += runs[j].size
            start, end = runs[i].b, runs[j].b + runs[j].size
            if i == 0 and j == len(runs) - 1:
                spans.append((len(words) + 1, 0, len(words), words[:start] + added + words[end:], missing))
            spans.append((common, start, end, added, missing))
    for common, start, end, added, missing in sorted(spans, key=lambda x: (-x[0], x[1])):
        if len(added) + len(missing) > different * (end - start) or any(c.isdigit() for w in added + missing for c in w):
            continue
        named = (common >= SHORT or words[start] == TAG) and re.search(rf"(?<!\S)(?:{name})(?!\S)", " ".join(words[start:end]))
        if common > len(words) or ((named or common >= LONG) and DENIED.isdisjoint(words[max(0, start - 3) : start])):
            return added, missing
    return None


@functools.lru_cache(maxsize=20_000)
def license_of(block: str, templates: tuple[tuple[str, str], ...], different: float = DIFFERENT) -> tuple[str, float, tuple[str, ...], tuple[str, ...]] | None:
    """(license, saved share of bytes, added words, missing words) of a block, or None.

    Templates are tried by the bytes that they save, the most first, ties by name.
    """
    text = " ".join(block.lower().split()).encode("utf-8", "replace")
    words = words_of(block)
    alone = len(zstandard.ZstdCompressor(level=19, write_content_size=False).compress(text))
    saved = [(1 - len(compressor.compress(text)) / alone, name, known) for name, known, compressor in _dictionaries(templates)]
    matches = {}
    for share, name, known in sorted(saved, key=lambda x: (-x[0], x[1])):
        code = re.escape(name.lower())
        names = "|".join([NAMES.get(name, code), f"{TAG} {code}", *([code] if "-" in name else [])])
        if share > 0 and not other_license(words, known) and (found := differences(words, known, names, different)):
            matches[name] = name, share, tuple(found[0]), tuple(found[1])
            if name not in EXTENDS.values():
                break
    best = next(iter(matches), None)
    return matches.get(next((more for more, less in EXTENDS.items() if less == best and more in matches), best))


def notices(text: str, templates: tuple[tuple[str, str], ...]) -> list[dict]:
    """The license notices of a text: its sentences that match a license, joined while the license stays and no word is between them."""
    out: list[dict] = []
    end = 0
    for start, sentence in _sentences(text):
        if not (_HINT.search(sentence) and (found := license_of(sentence.strip(), templates))):
            continue
        name, saved, added, missing = found
        last = out[-1] if out and not re.search(r"[^\W\d_]", text[end:start]) else None
        if last and (name in (last["license"], EXTENDS.get(last["license"])) or EXTENDS.get(name) == last["license"]):
            name = last["license"] if EXTENDS.get(last["license"]) == name else name
            last.update(license=name, saved=max(saved, last["saved"]), added=[*last["added"], *added], missing=[*last["missing"], *missing])
        else:
            out.append({"license": name, "start": start, "saved": saved, "added": list(added), "missing": list(missing)})
        end = start + len(sentence)
    return out


def _sentences(text: str) -> Iterator[tuple[int, str]]:
    """(start, sentence) of the text's sentences, which may go on over wrapped lines; one longer than a block is taken in blocks."""
    start = 0
    for line in WRAP.sub(lambda m: " " * len(m[0]), text).split("\n"):
        if _HINT.search(line):
            ends = [m.end() for m in SENTENCE.finditer(line)]
            for a, b in zip([0, *ends], [*ends, len(line)], strict=True):
                yield from ((start + i, line[i : min(i + BLOCK, b)]) for i in range(a, b, BLOCK))
        start += len(line) + 1


def licenses(text: Column, templates: dict[str, str] = TEMPLATES) -> Column:
    """The notices (license, start, saved, added, missing) in each whole text; none in a null or empty one."""
    given = tuple(templates.items())

    @F.arrow_udf("array<struct<license:string,start:int,saved:double,added:array<string>,missing:array<string>>>")
    def find_notices(texts: pa.Array) -> pa.Array:
        words = pa.list_(pa.string())
        notice = pa.struct([("license", pa.string()), ("start", pa.int32()), ("saved", pa.float64()), ("added", words), ("missing", words)])
        return pa.array([notices(x, given) for x in strings(texts)], pa.list_(notice))

    return find_notices(text)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row (key, license, start, saved, added, missing) for each license notice in the texts."""
    likely = docs.where(F.col(text).rlike(f"(?i){HINTS}"))
    return likely.select(key, F.explode(licenses(F.col(text), templates)).alias("notice")).select(key, "notice.*")
