import random
import re

from lossledger.llm.licenses import PHRASES, license_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    draw = random.Random(4)
    bits = ["Under the MIT", "license", "apache-license, version", "2", "2.0", "CC BY-NC", "cc", "by", "the", "ünder", "under the mit license", "\n"]
    rows = [(i, " ".join(draw.choices(bits, k=draw.randint(0, 40)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "under the mit"), (103, "license"), (104, "cc by nc " * 5000), (104, "cc by nc")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    got = sorted((r.doc_id, r.n_words, [(m.word, m.label) for m in r.found if m.exact]) for r in found)
    want = []
    for key, text in rows:
        words = words_of(text)
        places = [(i, x.label) for x in PHRASES for i in range(len(words)) if words[i:i + len(x.phrase.split())] == x.phrase.split()]
        want.append((key, len(words), sorted(places)))
    assert got == sorted(want)


def test_notices_need_their_phrase_and_most_of_the_rest(spark):
    rows = [(1, "This work is licensed under the GNU General Public License, version 3."), (2, "the gnu general public license version 9"),
            (3, "Permission is hereby granted, free of charge, to any one"), (4, "Permission is hereby granted, free of charge, to any person obtaining a copy of the software")]
    found = license_notices(spark.createDataFrame(rows + [(9 + i, "plain text") for i in range(9)], "doc_id long, text string"))
    assert {r.doc_id: [m.label for m in r.found] for r in found.collect() if r.found} == {1: ["gpl-3"], 4: ["mit"]}
    assert license_notices(spark.createDataFrame([], "doc_id long, text string, found int")).collect() == []


def test_published_notices(spark):
    gnu = lambda name, version: f"""# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU {name} General Public License as published by
        # the Free Software Foundation, {version} of the License, or (at your option) any later version."""
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    notices = [
        (gnu("", "either version 3"), ["gpl-3"]), (gnu("", "either version 2"), ["gpl-2"]), (gnu("", "version 2"), ["gpl-2"]), (gnu("", "either version 9"), []),
        (gnu("Lesser", "either version 2.1"), ["lgpl-2.1"]), (gnu("Lesser", "either version 3"), ["lgpl-3"]), (gnu("Library", "either version 2"), ["lgpl-2"]),
        (gnu("Affero", "either version 3"), ["agpl-3"]), ("under the terms of version 2 of the GNU General Public License", ["gpl-2"]), ("GNU General Public License v3.0", ["gpl-3"]),
        (f"{grant}, provided that the above copyright notice and this permission notice appear in all copies.", ["isc"]), (f"{grant}.", []),
        ("This is free and unencumbered software released into the public domain.", ["unlicense"])]
    rows = [(i, text) for i, (text, _) in enumerate(notices)] + [(100 + i, "plain text") for i in range(30)]
    found = {r.doc_id: [m.label for m in r.found] for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(notices))] == [labels for _, labels in notices]
