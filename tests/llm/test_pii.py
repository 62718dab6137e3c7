"""All names, addresses and numbers here are made up for the tests."""

import re

from restock.llm import pii

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute(text):
    found = []
    for kind, pattern in KINDS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(int(d) * 2, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) \
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn or kind == "phone" and 8 <= len(digits) <= 15:
                found.append((kind, m.start(), m.end()))
    return found


def test_entities_match_the_plain_patterns():
    import random

    rng = random.Random(2)
    parts = ["a", "é", "@", "@x.y", ".", "-", " ", "+", "1", "23", "255", "256", "0001", "4111 1111 1111 1111", "(", ")",
             "+49 (30) 123-456", "10.0.0.1", "me@b.c", "%", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert pii.find_entities(text) == brute(text), text
    assert pii.find_entities("1" * 200_000 + " " + "a" * 200_000 + "@") == []


def test_terms_that_give_an_entity_away(documents):
    rows = [(i, f"Please ask Zanzibar about the order, ana@example.org knows {i}.") for i in range(6)]
    rows += [(100 + i, "The order about which people ask is on its way, please wait.") for i in range(60)]
    rows += [(200 + i, f"Please ask about the order at u{i}@example.org today.") for i in range(10)]
    rows += [(None, "call +49 30 1234567"), (300, None), (301, ""), (0, rows[0][1])]
    df = documents(rows)
    got = pii.sensitive_spans(df).collect()
    assert len(got) == len(rows)
    for r in got:
        text = dict(rows)[r.doc_id] or ""
        assert [tuple(s) for s in r.base] == brute(text)
        terms = {text[s.start:s.end].lower() for s in r.revealing}
        assert terms == ({"zanzibar", "knows"} if r.doc_id is not None and r.doc_id < 6 else set())
    clean = {r.doc_id: r.text for r in pii.sanitised_documents(df).collect()}
    assert clean[3] == "Please ask  about the order, [EMAIL]  3."
    assert clean[100] == rows[6][1] and clean[300] == ""
    digests = pii.span_digests(df).where("doc_id = 3").first()
    assert (digests.n_email, digests.n_ip, digests.spans) == (1, 0, "email:37:52,term:11:19,term:53:58")


def test_revealing_terms_are_marked_everywhere(documents):
    far = "The order is on its way. " * 10
    rows = [(i, f"Zanzibar, ana@example.org. {far}Zanzibar again {i}, zanzibar@example.net") for i in range(9)]
    rows += [(50, "Nobody but Zanzibar was there."), (None, "Zanzibar"), (None, "Zanzibar"), (51, "Zanzibars")]
    rows += [(100 + i, f"{far} again Nobody but was there") for i in range(400)]
    found = pii.sensitive_spans(documents(rows)).where("doc_id is null or doc_id < 100").collect()
    assert len(found) == 13
    for r in found:
        places = [(s.start, s.end) for s in r.revealing]
        assert places == ([(0, 8), (277, 285)] if r.doc_id in range(9) else
                          {50: [(11, 19)], 51: [], None: [(0, 8)]}[r.doc_id])


def test_words_outside_entities_match_a_plain_search():
    text = "éana@b.cd Ask ana, 10.0.0.1abc or +49 30 1234567 x @ananas ana@b.cd-ana 4111 1111 1111 1111 end"
    taken = pii.find_entities(text)
    assert list(pii.free_terms(text)) == [
        (m[0].lower(), *m.span()) for m in re.finditer(r"[^\W\d_]{3,}", text)
        if not any(m.start() < e and s < m.end() for _, s, e in taken)]


def test_generalised_terms_say_what_they_are():
    assert pii.sanitise("Ask Ana or x@y.z", [("email", 11, 16)], [(4, 7, "generalise"), (0, 3, "remove")]) == \
        " [NAME] or [EMAIL]"


def test_empty_table(documents):
    assert pii.span_digests(documents([])).count() == 0
