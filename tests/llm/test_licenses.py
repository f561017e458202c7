"""Licence notices with lost blanks, as in texts extracted from other formats; made up for the test."""

from itertools import combinations

import pyarrow as pa

from ringledger.llm.licenses import NOTICES, find_notices


def test_notices_with_lost_or_replaced_blanks_are_found():
    texts, expected = [], []
    for which, notice in enumerate(NOTICES):
        blanks = [i for i, c in enumerate(notice.words) if c == " "]
        for lost in list(combinations(blanks, notice.errors))[::20 if notice.errors > 2 else 1]:
            for letter in ("", "x"):
                words = "".join(letter if i in lost else c for i, c in enumerate(notice.words))
                texts.append(f"as stated, {words}. more")
                expected.append((which, notice.errors))
    _, rows = find_notices(pa.array(texts))
    found = {(text, which, errors) for text, which, errors, *_ in rows}
    assert [(texts[i], *e) for i, e in enumerate(expected) if (i, *e) not in found] == []
