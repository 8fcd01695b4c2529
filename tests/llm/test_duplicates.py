"""Exact and near duplicates and repeated passages against brute force. All texts are made up."""

import re
from collections import Counter

from aerocast.llm.exact_dedup import drop_copies, resolve_copies
from aerocast.llm.near_duplicates import near_duplicate_groups
from aerocast.llm.repeated_passages import remove_repeats, strip_documents
from tests.llm.conftest import ODD, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_exact_copies(documents):
    rows = [*ODD, *[(i, "copy") for i in range(100, 160)]]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in resolve_copies(documents(rows), fan_in=2).collect()}
    held = [(i, t or "") for i, t in rows if i is not None]
    size, last = Counter(t for _, t in held), {t: i for i, t in sorted(held)}
    assert got == {i: (last[t], size[t], last[t] == i) for i, t in held}
    assert drop_copies(documents(rows)).where("doc_id is not null").count() == len(size)
    assert resolve_copies(documents(rows).limit(0)).count() == 0


def test_near_duplicates(documents):
    base = prose(1, 120).split()
    chain = [" ".join(f"x{j}" if k % 29 < j else w for k, w in enumerate(base)) for j in range(6)]
    rows = [*ODD, *[(20 + i, t) for i, t in enumerate(chain)], (40, chain[0].upper()), (41, prose(2, 200)), (42, prose(3, 9))]
    texts = {i: [w.lower() for w in WORD.findall(t or "")] for i, t in rows if i is not None}
    sets = {i: {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set() for i, w in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:  # labels spread over links until they settle
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(rows), shingle_words=2).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_passages(documents):
    passage = prose(9, 40)
    rows = [*ODD, (20, f"{prose(1, 50)} {passage}\n{prose(2, 5)}"), (21, f"{prose(3, 3)}  {passage} {prose(4, 60)}"),
            (22, " ".join(["same"] * 50)), (23, prose(5, 35)), (24, f"{prose(6, 34)} end {prose(6, 34)}"), (25, prose(7, 300)), (26, prose(7, 300))]
    texts = {i: WORD.findall(t or "") for i, t in rows if i is not None}
    seen = Counter(tuple(w[k : k + 35]) for w in texts.values() for k in range(len(w) - 34))
    want = {}
    for i, w in texts.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(documents(rows)).collect()}
    assert got == want
    left = {r.doc_id: r for r in strip_documents(documents(rows)).collect()}
    assert left[23].text == rows[[i for i, _ in rows].index(23)][1] and 25 not in left and left[20].n_chars == len(left[20].text)
