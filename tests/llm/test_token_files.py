"""Token ids of words put together against those of whole texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm.token_files import WordTokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_parted_words_have_the_ids_of_the_whole_text():
    draw = random.Random(5)
    parts = ["it's", "'Sam", "we'LL", "!'s", "'", "''re", "a", "B", "house", "7", "1984", ",", "...", "$",
             "é", "́", "̸", "=", "é", "ß", "٣", " ", "\u0085", "\x1c", "\x00", "\x7f", " ", "\n",
             "K", ";", "한", "🙂", "Σ"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)] + [None, ""]
    with open(FILE, encoding="utf-8") as f:
        found = list(WordTokenizer(f.read()).encode(pa.array(texts)))
    ids, sizes = (np.concatenate(c) for c in zip(*found))
    plain = Tokenizer.from_file(FILE)
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_words_with_other_marks_are_not_learnt_again():
    # the same two words between marks and numbers that are never the same
    text = " ".join(f"(house{i}),tree{'!' * (i % 7)}" for i in range(500))
    with open(FILE, encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    list(tokenizer.encode(pa.array([text])))
    assert len(tokenizer.known) < 520
