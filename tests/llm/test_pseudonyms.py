"""Personal values beside each other and beside other numbers; all are made up for the test."""

from ringledger.llm.pseudonyms import Pseudonymizer, pseudonymize


def test_every_address_of_a_list_is_replaced():
    text = "To: jo@a.example, mo@b.example;al.x@c.example <" + "y" * 64 + "@d.example>"
    new, spans = Pseudonymizer(b"key").replace(text)
    assert [text[a:b].partition("@")[2] for _, a, b in spans] == ["a.example", "b.example", "c.example", "d.example"]
    assert not any(name in new for name in ("jo@", "mo@", "al.x@", "yyy@"))


def test_values_beside_other_numbers_and_words_are_found():
    card, account = "4111 1111 1111 1111", "ES91 2100 0418 4502 0005 1332"
    work = Pseudonymizer(b"key")
    alone = {v: work.replace(v)[0] for v in (card, account, "2020-05-01")}
    for text, value in [(f"order 12 {card} paid", card), (f"card {card} 12 paid", card), (f"12345678 {card}", card),
                        (f"from {account} EUR 5", account), (f"{account} PAID", account), ("no 99-12-2020-05-01", "2020-05-01")]:
        new, spans = work.replace(text)
        assert new == text.replace(value, alone[value])
        assert work.replace(new, back=True, given=spans)[0] == text


def test_stored_spans_reverse_every_replacement(spark):
    texts = [f"order {n} 4111 1111 1111 1111 paid" for n in range(10, 60)] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    back = pseudonymize(pseudonymize(docs, b"key"), b"key", back=True)
    assert [r.text for r in back.collect()] == texts
