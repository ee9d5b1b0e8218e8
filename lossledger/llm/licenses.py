"""Finds licence notices in documents with a positional index of rare licence words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.words import ALNUM, find_words, slices


@dataclass(frozen=True)
class Template:
    """A notice and the phrase of it that must stand in a text word for word.

    needed is another part of the notice, such as its version, that must stand at its place.
    """

    label: str
    phrase: str
    notice: str = ""
    needed: str = ""


def _gnu(label: str, name: str, version: str) -> tuple[Template, ...]:
    """The ways in which notices name a GNU licence and its version."""
    published = f"under the terms of the {name} as published by the free software foundation"
    return (
        Template(label, f"{name} version {version}", f"licensed under the {name} version {version}"),
        Template(label, f"{name} v{version}"),
        Template(label, name, f"{published} either version {version} of the license or at your option any later version", f"either version {version} of the license"),
        Template(label, name, f"{published} version {version} of the license", f"version {version} of the license"),
        Template(label, name, f"under the terms of version {version} of the {name}", f"version {version} of the"),
    )


#: Phrases that name a licence by themselves.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

#: Notices that may be worded a little differently around their phrase.
NOTICES = (
    *_gnu("gpl-2", "gnu general public license", "2"),
    *_gnu("gpl-3", "gnu general public license", "3"),
    *_gnu("lgpl-2", "gnu library general public license", "2"),
    *_gnu("lgpl-2.1", "gnu lesser general public license", "2 1"),
    *_gnu("lgpl-3", "gnu lesser general public license", "3"),
    *_gnu("agpl-3", "gnu affero general public license", "3"),
    Template("mpl-2", "mozilla public license v 2 0", "subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    Template("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("isc", "distribute this software for any purpose with or without fee is hereby granted",
             "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
             "provided that the above copyright notice"),
    Template("isc", "under the isc license"),
    Template("unlicense", "free and unencumbered software released into the public domain", "this is free and unencumbered software released into the public domain"),
    Template("unlicense", "under the unlicense"),
)

FOUND = "array<struct<label:string,word:long,exact:boolean,score:double>>"


def license_notices(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES,
                    least: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where licence phrases and notices stand in each document.

    Words are runs of digits, letters a-z and non-ASCII characters after lower-casing A-Z.
    A first pass counts in how many documents each licence word occurs.  The rarest word of
    each template's phrase is its entry in the index: only where a document has that word
    are the other words compared, each at its place relative to the entry.  The phrase must
    match whole; a notice also needs `least` of its words, weighted by their rarity.

    Returns one row per row of `docs`: `id_col`, n_words and found, the matches in text order
    with the word number (from 0) where the phrase starts; exact marks those of `phrases`.
    Null and empty texts have no words and no matches.  Other columns are ignored.
    """
    templates = [*phrases, *notices]
    hashed = [(_hashes(x.phrase), _hashes(x.notice or x.phrase)) for x in templates]
    words = np.unique(np.concatenate([x for pair in hashed for x in pair]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(partial(_documents_with, words=words), "word int, docs long").groupBy("word").agg(F.sum("docs").alias("docs")).collect()
    count = {r.word: r.docs for r in counted}
    rarity = np.array([np.log((1 + count.get(-1, 0)) / (1 + count.get(k, 0))) for k in range(len(words))]) + 1e-6
    index = []
    for template, (phrase, notice) in zip(templates, hashed):
        weight = rarity[np.searchsorted(words, phrase)]
        entry = int(np.argmax(weight))
        needed = _hashes(template.needed)
        part = _place(notice, needed)
        index.append((template.label, phrase, entry, notice, _place(notice, phrase), slice(part, part + len(needed)), rarity[np.searchsorted(words, notice)]))
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(partial(_matches, index=index, exact=len(phrases), least=least), f"id {kind}, n_words long, found {FOUND}") \
        .withColumnRenamed("id", id_col)


def _hashes(text: str) -> np.ndarray:
    return find_words(pa.array([text]), ALNUM).hashes()


def _place(notice: np.ndarray, part: np.ndarray) -> int:
    return next(k for k in range(len(notice)) if np.array_equal(notice[k : k + len(part)], part))


def _documents_with(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many texts of this task each word occurs; -1 counts all texts."""
    docs, total = np.zeros(len(words), dtype=np.int64), 0
    for batch in batches:
        total += len(batch)
        for low, high in slices(batch.column("text")):
            found = find_words(batch.column("text").slice(low, high - low), ALNUM)
            hashes = found.hashes()
            place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            at = np.flatnonzero(words[place] == hashes)
            text = np.searchsorted(found.first, at, side="right") - 1
            docs += np.bincount(np.unique(text * len(words) + place[at]) % len(words), minlength=len(words))
    yield pa.RecordBatch.from_arrays([pa.array([-1, *range(len(words))], pa.int32()), pa.array([total, *docs.tolist()], pa.int64())], ["word", "docs"])


def _matches(batches: Iterator[pa.RecordBatch], index: list, exact: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, found = batch.column("text"), [], []
        for low, high in slices(texts):
            words = find_words(texts.slice(low, high - low), ALNUM)
            hashes, first = words.hashes(), words.first
            matches: list[list[dict]] = [[] for _ in range(high - low)]
            for k, (label, phrase, entry, notice, offset, needed, weight) in enumerate(index):
                at = np.flatnonzero(hashes == phrase[entry])
                text = np.searchsorted(first, at, side="right") - 1
                start = at - entry
                inside = (start >= first[text]) & (start + len(phrase) <= first[text + 1])
                start, text = start[inside], text[inside]
                whole = (hashes[start[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
                for s, t in zip(start[whole].tolist(), text[whole].tolist()):
                    place = s - offset + np.arange(len(notice))
                    there = (place >= first[t]) & (place < first[t + 1])
                    same = there & (hashes[np.where(there, place, 0)] == notice)
                    score = min(1.0, float(weight[same].sum() / weight.sum()))
                    if k < exact or score >= least and same[needed].all():
                        matches[t].append({"label": label, "word": s - int(first[t]), "exact": k < exact, "score": score})
            counts.append(words.counts)
            found += [sorted(x, key=lambda m: (m["word"], m["label"])) for x in matches]
        kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("exact", pa.bool_()), ("score", pa.float64())]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(found, kind)],
                                         ["id", "n_words", "found"])
