import json
import os
import random

import pytest
from tokenizers import Tokenizer

from ringledger.llm.byte_pairs import BytePairs, decode_ids, encode_texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: clitics, blanks of all kinds, marks, an end-of-text token, scripts, a character newer than most tables.
ODD = ["", " ", "\n\n  a", "it's we'll I'D 'tis", "x<|endoftext|> y<|endoftext|>", "a  b \x1c\x85c", "naïve Ωmega 東京都 42½",
       "👩‍👩‍👧 é", "a՘b࢏꟎ 1\U00011de0", "no  double   spaces ", "\0�", "antidisestablishmentarianism"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary():
    with open(VOCABULARY, encoding="utf-8") as file:
        return BytePairs(file.read())


def test_ids_equal_the_library(library, vocabulary):
    draw = random.Random(5)
    letters = "aaaeeinrstl   \n'.,-0123éßжя日本𝛑" + chr(0x1F600)
    texts = ODD + ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(3000)] + ["ab" * 20_000, "=" * 3000]
    for text in texts:
        ids = memoryview(vocabulary.encode(text)).cast("i").tolist() if text else []
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert vocabulary.decode(ids) == text


def test_any_ids_decode_like_the_library(library, vocabulary):
    draw = random.Random(6)
    for _ in range(2000):
        ids = [draw.choice([draw.randrange(256), draw.randrange(50_257)]) for _ in range(8)]
        assert vocabulary.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert vocabulary.decode([10 ** 9]) == ""


def test_tables(spark, odd_docs, no_docs, library):
    """Null, empty and repeated rows stay; columns of the same names as the results' don't matter."""
    for docs in (odd_docs, no_docs):
        rows = docs.selectExpr("*", "1 as ids").collect()
        found = decode_ids(encode_texts(docs.selectExpr("*", "1 as ids"), VOCABULARY), VOCABULARY).collect()
        expected = [(r.doc_id, library.encode(r.text or "").ids, r.text or "") for r in rows]
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_other_vocabularies_are_refused():
    with open(VOCABULARY, encoding="utf-8") as file:
        parts = json.load(file)
    parts["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="byte-level"):
        BytePairs(json.dumps(parts))
