"""Licence recognition by sentences.

Texts are cut into sentences, which are looked up among the sentences of known
licences, by their words alone. The sequence of identifiers found is matched against
ordered rules. A rule holds where its sentences follow one another, with nothing but
unknown text between them. Every line end and colon cuts a text, so a known sentence may
consist of several pieces of it.

Known sentences and rules are arguments: a table of thousands costs no more time than a
few, as texts follow both through trees, word by word and identifier by identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import in_small_batches

# Sentences of public licences and notices, with their identifiers.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.", "MIT License",
                 "This project is licensed under the MIT License."],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "apache-name": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.", "Apache License, Version 2.0"],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "gpl-3": ["This work is licensed under the GNU General Public License, version 3.", "GNU General Public License version 3"],
    "gpl-grant": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl-2": ["GNU General Public License version 2", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."],
    "gpl-2-grant": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "lgpl-2-grant": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "lgpl-3-grant": ["This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "agpl-3-grant": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "mpl-2": ["Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "isc-grant": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "epl-2": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "public-domain": ["This is free and unencumbered software released into the public domain."],
    "cc0": ["Licensed under CC0 1.0.", "CC0 1.0 Universal"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0."],
    "reserved": ["All rights reserved."],
}

# Licence -> sequences of sentences that grant it; longer sequences say more.
RULES = {
    "MIT": [("mit-name",), ("mit-grant", "mit-notice")],
    "Apache-2.0": [("apache-name",), ("apache-name", "apache-copy")],
    "BSD-2-Clause": [("bsd-grant", "bsd-source", "bsd-binary")],
    "BSD-3-Clause": [("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")],
    "GPL-3.0-only": [("gpl-3",)],
    "GPL-3.0-or-later": [("gpl-grant",)],
    "GPL-2.0-only": [("gpl-2",)],
    "GPL-2.0-or-later": [("gpl-2-grant",)],
    "LGPL-2.1-or-later": [("lgpl-2-grant",)],
    "LGPL-3.0-or-later": [("lgpl-3-grant",)],
    "AGPL-3.0-or-later": [("agpl-3-grant",)],
    "MPL-2.0": [("mpl-2",)],
    "ISC": [("isc-grant",)],
    "EPL-2.0": [("epl-2",)],
    "Unlicense": [("public-domain",)],
    "CC0-1.0": [("cc0",)],
    "CC-BY-4.0": [("cc-by",)],
    "CC-BY-SA-4.0": [("cc-by-sa",)],
    "CC-BY-NC-4.0": [("cc-by-nc",)],
    "proprietary": [("reserved",)],
}

# A line that names the licence of a file by its identifier.
for _name in [name for name in RULES if name != "proprietary"]:
    SENTENCES[f"spdx-{_name}"] = [f"SPDX-License-Identifier: {_name}"]
    RULES[_name].append((f"spdx-{_name}",))

_CUT = re.compile(r"(?<=[.!?:])\s+|[\r\n]+")
_WORD = re.compile(r"[^\W_]+")


def _tree(sequences: Iterable[tuple[Sequence[str], str]]) -> dict:
    """Nested dictionaries by the parts of each sequence; the names of those that end
    at a node are under its key ``None``."""
    root: dict = {}
    for parts, name in sequences:
        node = root
        for part in parts:
            node = node.setdefault(part, {})
        if parts:
            node.setdefault(None, []).append(name)
    return root


def _sentences_in(text: str, known: dict) -> list[str]:
    """The known sentences of a text in order, the longest where several begin."""
    pieces = [p for p in _CUT.split(text.lower()) if _WORD.search(p)]
    found, at = [], 0
    while at < len(pieces):
        node, name, after = known, None, at + 1
        for upto in range(at, len(pieces)):
            for word in _WORD.finditer(pieces[upto]):
                node = node.get(word.group())
                if node is None:
                    break
            if node is None:
                break
            if None in node:
                name, after = node[None][0], upto + 1
        if name is not None:
            found.append(name)
        at = after
    return found


def _rules_in(ids: list[str], rules: dict) -> list[str]:
    """The names of the longest rules that hold from each identifier on."""
    names = set()
    for at in range(len(ids)):
        node, longest, upto = rules, [], at
        while upto < len(ids) and (node := node.get(ids[upto])) is not None:
            longest, upto = node.get(None, longest), upto + 1
        names.update(longest)
    return sorted(names)


def recognise(docs: DataFrame, text: str = "text", sentences: Mapping[str, Sequence[str]] = SENTENCES,
              rules: Mapping[str, Sequence[Sequence[str]]] = RULES) -> DataFrame:
    """``docs`` with ``sentence_ids``, the known sentences in order, and
    ``licences``, the names of all rules that hold, sorted; a rule that another one
    continues gives way to it. Columns of those names are replaced.

    ``sentences`` maps identifiers to the wordings of a sentence, ``rules`` names to the
    sequences of identifiers that each suffice. Null, empty and unlicensed texts get
    empty lists, and so do lines that combine several identifiers by ``OR`` or ``AND``.
    Repeated rows stay; an empty table gives an empty result."""
    known = _tree((_WORD.findall(s.lower()), name) for name, wordings in sentences.items() for s in wordings)
    ordered = _tree((sequence, name) for name, sequences in rules.items() for sequence in sequences)

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            ids = [_sentences_in(t.as_py() or "", known) for t in column]
            lists = [pa.array(values, pa.list_(pa.string())) for values in (ids, [_rules_in(i, ordered) for i in ids])]
            yield pa.StructArray.from_arrays(lists, ["sentence_ids", "licences"])

    found = F.arrow_udf(find, "struct<sentence_ids:array<string>,licences:array<string>>")
    others = [c for c in docs.columns if c not in ("sentence_ids", "licences")]
    return in_small_batches(docs).select(*others, found(F.col(text)).alias("_found")).select(
        *others, F.col("_found.sentence_ids").alias("sentence_ids"), F.col("_found.licences").alias("licences"))
