"""Licence notices: phrases against a plain search, longer notices against texts made up for the test."""

import random

import pytest

from dockyard.llm.decontamination import normal_words
from dockyard.llm.licences import NOTICES, PHRASES, NoticeIndex, build_index, find_licences

FILLER = "the stock of this part was counted in bin by the public on the same day cc license all".split()


def _plain_search(text):
    words = normal_words(text)
    found = []
    for notice in PHRASES:
        phrase = normal_words(notice.text)
        found += [(i, notice.label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    return len(words), sorted(found)


def _texts():
    draw = random.Random(5)
    texts = [None, "", " \n", "CC-BY", "cc by by cc by", "General  PUBLIC\nLicense", "all rights", "generál public license",
             "all rights reserved " * 3000, "public license general public license"]
    for _ in range(200):
        words = draw.choices(FILLER, k=draw.randrange(40))
        for _ in range(draw.randrange(4)):
            words.insert(draw.randrange(len(words) + 1), draw.choice(PHRASES).text)
        texts.append(" ".join(words))
    return texts


def test_every_place_of_a_phrase_is_found(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_licences(docs, build_index(docs)).collect()
    assert len(found) == len(texts)
    for row in found:
        got = row.licences.n_words, sorted((p.start, p.label) for p in row.licences.places if p.phrase)
        assert got == _plain_search(texts[row.doc_id]), texts[row.doc_id]


@pytest.mark.parametrize("notice", NOTICES, ids=lambda n: f"{n.label}-{len(n.text)}")
def test_notices_are_found_in_running_text(notice):
    index = NoticeIndex(PHRASES + NOTICES, {b"the": 900, b"of": 800, b"by": 500})
    count, places = index.find(f"Some words before. {notice.text.title()} and some after")
    assert (notice.label, 3, 1.0, False) in places
    assert count == len(normal_words(notice.text)) + 6


def test_edited_notices_keep_their_label_but_need_the_key_phrases():
    index = NoticeIndex(PHRASES + NOTICES)
    mit = next(n.text for n in NOTICES if n.label == "mit" and len(n.text) > 60)
    (label, start, likeness, phrase), = index.find("x y " + mit.replace("obtaining", "receiving"))[1]
    assert (label, start, phrase) == ("mit", 2, False) and 0.9 < likeness < 1
    assert index.find(mit.replace("free of charge", "for money"))[1] == []
    assert index.find("the license of this software is granted to any person without charge")[1] == []


def test_empty_table_and_replaced_column(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, licences int")
    assert find_licences(docs, build_index(docs)).collect() == []
    row, = find_licences(spark.createDataFrame([(1, "cc by", 3)], docs.schema), build_index(docs)).collect()
    assert row.licences.places[0].label == "cc-by"
