"""Recognise licences in texts by known sentences in a known order.

Known licence sentences are looked for in the text's words, whether its lines
are wrapped or joined, and mapped to their identifiers.  A licence is found
where the sequence of identifiers holds those of one of its rules, in the
rule's order; sentences that are not known may stand between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.common import ASCII_UPPER, lower_ascii, table

# Known licence sentences, by identifier.  The wording is that of the published licences and notices.
SENTENCES = {
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License", "The MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "apache-2-notice": ["Licensed under the Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")", "Released under the Apache License, Version 2.0"],
    "apache-2-terms": ["you may not use this file except in compliance with the License"],
    "gpl-3-notice": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3"],
    "gpl-grant": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "gpl-2-grant": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"],
    "gpl-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"],
    "cc-by-4-notice": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-4-notice": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc-4-notice": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-names": ["may be used to endorse or promote products derived from this software without specific prior written permission"],
    "lgpl-3-grant": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "lgpl-2.1-grant": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"],
    "agpl-3-grant": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "cc0-waiver": ["has waived all copyright and related or neighboring rights to this work"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "mpl-2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

# Licence names with the sequences of sentences that state them.
RULES = {
    "MIT": [["mit-notice"], ["mit-grant", "mit-condition"]],
    "Apache-2.0": [["apache-2-notice"]],
    "GPL-3.0": [["gpl-3-notice"]],
    "GPL-3.0-or-later": [["gpl-grant", "gpl-warranty"]],
    "GPL-2.0-or-later": [["gpl-2-grant", "gpl-warranty"]],
    "CC-BY-4.0": [["cc-by-4-notice"]],
    "CC-BY-SA-4.0": [["cc-by-sa-4-notice"]],
    "CC-BY-NC-4.0": [["cc-by-nc-4-notice"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "LGPL-3.0-or-later": [["lgpl-3-grant"]],
    "LGPL-2.1-or-later": [["lgpl-2.1-grant"]],
    "AGPL-3.0-or-later": [["agpl-3-grant"]],
    "CC0-1.0": [["cc0-waiver"]],
    "Unlicense": [["unlicense"]],
    "ISC": [["isc-grant"]],
    "MPL-2.0": [["mpl-2-notice"]],
}

# Licences whose sentences begin those of a longer one, with the sentence that makes it the longer one.
UNLESS = {"BSD-2-Clause": "bsd-names"}

# A known sentence ends where the text has a sentence or line end.  One of this many words may follow others
# on its line, such as a copyright notice that was joined to it; shorter ones have to stand alone.
LONG = 10

_END = r"[.!?:;]+(?=\s|$)|[\r\n]"
_BETWEEN_WORDS = r"[^a-z0-9\n\x{C0}-\x{1FFF}\x{2070}-\x{10FFFF}]+"


def _words(sentence: str) -> str:
    """Lower-case letters and digits with single spaces between them, as in a text whose ends are taken out."""
    lower = sentence.translate(str.maketrans(ASCII_UPPER, ASCII_UPPER.lower()))
    return re.sub(r"[^a-z0-9\u00c0-\u1fff\u2070-\U0010ffff]+", " ", lower).strip()


def _wording(forms: Iterable[str]) -> str:
    """A pattern for known sentences, longest first.  Ends may stand between words: lines wrap, and notices hold ';' and ':'."""
    long, short = [], []
    for form in sorted(forms, key=lambda f: (-len(f), f)):
        (long if form.count(" ") + 1 >= LONG else short).append(form.replace(" ", r"[ \n]+"))
    starts = ((r"[ \n] ?", long), (r"\n ?", short))
    return "|".join(f"{start}(?:{'|'.join(found)})(?= ?\\n)" for start, found in starts if found)


def scan_licences(
    spark: SparkSession, docs: DataFrame, sentences: Mapping[str, Sequence[str]] = SENTENCES, rules: Mapping[str, Sequence[Sequence[str]]] = RULES
) -> DataFrame:
    """(doc_id, sentence_ids, licences) for every row of `docs` (doc_id, text).

    sentence_ids are the known sentences in the text's order, repeats kept;
    licences are the sorted names of the rules that hold.  Null, empty and
    licence-free texts have two empty lists.
    """
    forms = {_words(s): i for i, spoken in sentences.items() for s in spoken}
    known = F.create_map(*[F.lit(x) for pair in sorted(forms.items()) for x in pair])
    ended = F.regexp_replace(lower_ascii(F.coalesce("text", F.lit(""))), _END, "\n")
    plain = F.concat(F.lit("\n"), F.regexp_replace(ended, _BETWEEN_WORDS, " "), F.lit("\n"))
    spoken = F.regexp_extract_all(plain, F.lit(_wording(forms)), F.lit(0))
    found = docs.select("doc_id", F.transform(spoken, lambda s: F.element_at(known, F.trim(F.regexp_replace(s, r"[ \n]+", " ")))).alias("sentence_ids"))
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))

    def holds(name: str, options: Sequence[Sequence[str]]) -> Column:
        orders = [".* ".join(f"{s} " for s in option) for option in options]
        if name in UNLESS:
            # The longer licence's sentence does not come before the shorter one begins again.
            orders = [f"{order}(?!(?:(?! {option[0]} ).)*{UNLESS[name]} )" for order, option in zip(orders, options)]
            orders = [order.replace(".* ", f"(?:(?! {option[0]} ).)* ") for order, option in zip(orders, options)]
        return sequence.rlike("|".join(f" {order}" for order in orders))

    names = F.array(*[F.when(holds(name, options), F.lit(name)) for name, options in sorted(rules.items())])
    return found.select("doc_id", "sentence_ids", F.filter(names, lambda n: n.isNotNull()).alias("licences"))


def run_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences stated in every document, with the licence sentences found."""
    return scan_licences(spark, table(spark, data_dir, "documents"))
