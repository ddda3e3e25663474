"""Letters that libraries know from different Unicode versions, against tokenizers."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tavola.llm import bpe


def test_new_letters_are_encoded_as_tokenizers_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library, own = Tokenizer.from_file(path), bpe.TextEncoder(bpe.Vocabulary(bpe.read_vocabulary(path)))
    draw = random.Random(1)
    letters = "₏ꟌꟋᲉ\U00010d50\U00016d40\U0001f600éAa 1.'sΣİ中"
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 12))) for _ in range(1500)]
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
