from viewtide.llm.licences import RULES, SENTENCES, scan_licences

MIT_TEXT = """Copyright (c) 2020 Somebody

{}:

{}.
"""


def scan(spark, texts, **more):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: (r.sentence_ids, r.licences) for r in scan_licences(spark, docs, **more).collect()}


def test_notices_full_texts_and_order(spark):
    grant, condition = SENTENCES["mit-grant"][0], SENTENCES["mit-condition"][0]
    wrapped = MIT_TEXT.format(grant.replace(" to deal", "\n * to deal"), condition.replace(" shall", "\n# shall"))
    found = scan(spark, [
        "some words\nReleased under the MIT License.\nmore", "LICENSED UNDER CC BY-NC 4.0.", MIT_TEXT.format(grant, condition), wrapped,
        MIT_TEXT.format(condition, grant), "the mit licence is named here only", None, "", "x" * 300_000 + ". Licensed under the Apache License, Version 2.0.",
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
    ])
    assert [found[i][1] for i in range(10)] == [["MIT"], ["CC-BY-NC-4.0"], ["MIT"], ["MIT"], [], [], [], [], ["Apache-2.0"], ["Apache-2.0", "MIT"]]
    assert found[4][0] == ["mit-condition", "mit-grant"]


PUBLISHED = {
    "GPL-3.0-or-later": """Copyright (C) 2020  Somebody

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
""",
    "GPL-2.0-or-later": """Copyright (C) 2020  Somebody

    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
""",
    "Apache-2.0": """Copyright 2020 Somebody

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
""",
    "MIT": """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
}


def test_published_notices_wrapped_commented_and_on_one_line(spark):
    texts = [form for text in PUBLISHED.values() for form in (text, "# " + text.replace("\n", "\n# "), " ".join(text.split()))]
    found = scan(spark, texts)
    assert [found[i][1] for i in range(len(texts))] == [[name] for name in PUBLISHED for _ in range(3)]


def test_every_rule_is_found_in_its_own_sentences(spark):
    cases = [(name, option) for name, options in RULES.items() for option in options]
    found = scan(spark, [". Other words here. ".join(SENTENCES[s][-1] for s in option) + "." for _, option in cases])
    for i, (name, option) in enumerate(cases):
        assert found[i][0] == option and name in found[i][1]


def test_own_rules(spark):
    """Made-up sentences and rules."""
    found = scan(spark, ["a b. c d. a b", "c d. a b"], sentences={"x": ["A b"], "y": ["C, d"]}, rules={"xyx": [["x", "y", "x"]], "yx": [["y", "x"]]})
    assert found == {0: (["x", "y", "x"], ["xyx", "yx"]), 1: (["y", "x"], ["yx"])}


def test_three_clauses_are_not_two(spark):
    two = ". ".join(SENTENCES[s][0] for s in ("bsd-grant", "bsd-source", "bsd-binary")) + ". "
    three = two + "Neither the name of the copyright holder nor the names of its contributors " + SENTENCES["bsd-names"][0] + ". "
    found = scan(spark, [two, three, two + three, three + two])
    both = ["BSD-2-Clause", "BSD-3-Clause"]
    assert [found[i][1] for i in range(4)] == [both[:1], both[1:], both, both]
