import hashlib
import itertools
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from optiledger.llm.pii import (
    KINDS, ChainModel, _joined, candidate_runs, find_personal_data, luhn, pattern_spans, train_model)

# All personal data in this file is made up for the tests.
PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_search(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 1 and max(map(int, m[0].split("."))) > 255 or kind == 3 and not 9 <= len(digits) <= 15
                    or kind == 2 and not (12 <= len(digits) <= 19 and luhn(digits))):
                continue
            out.append((m.start(), kind, m.end()))
    return sorted(out)


PIECES = ["a@b.c", "@", ".", "d", "é", " ", "-", "+1 ", "(20) ", "4111 1111 1111 1111", "10.0.0.1", "7", "256", "x_y", "\n"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_patterns_equal_a_plain_search(text):
    assert pattern_spans(text) == plain_search(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a", "1", "b2", "@", "cc"]), max_size=30).map(" ".join))
def test_runs_hold_every_hint_with_its_neighbours(text):
    words = [m.span() for m in re.finditer(r"\S+", text)]
    near = {words[j] for i, (a, b) in enumerate(words) if re.search("[0-9@]", text[a:b])
            for j in range(max(0, i - 2), min(len(words), i + 3))}
    got = [w for run in candidate_runs(text) for w in run]
    assert got == sorted(set(got)) and set(got) == near


def test_decoding_and_gradient_equal_brute_force():
    random = np.random.default_rng(0)
    model = ChainModel(3)
    model.emission[:6] = random.normal(size=(6, 3))
    model.transition[:] = random.normal(size=(3, 3))
    sequences = [[[0, 1], [2, 2], [3, 4]], [[5, 5]], [[1, 0], [1, 3]]]

    def score(sequence, path):
        return (sum(model.emission[f, y] for w, y in zip(sequence, path) for f in w)
                + sum(model.transition[a, b] for a, b in zip(path, path[1:])))

    labels = [[0, 2, 1], [1], [2, 2]]
    for sequence, got in zip(sequences, model.decode(sequences)):
        best = max(itertools.product(range(3), repeat=len(sequence)), key=lambda p: score(sequence, p))
        assert tuple(got) == best

    def likelihood():
        return sum(score(s, y) - np.log(sum(np.exp(score(s, p)) for p in itertools.product(range(3), repeat=len(s))))
                   for s, y in zip(sequences, labels))

    emission, transition = model._gradient(sequences, labels, 0.0)
    for weights, gradient, at in ((model.emission, emission, (1, 2)), (model.transition, transition, (2, 1))):
        before = likelihood()
        weights[at] += 1e-5
        assert abs((likelihood() - before) / 1e-5 - gradient[at]) < 1e-3
        weights[at] -= 1e-5


def test_model_finds_what_patterns_miss(documents):
    texts = {1: "Please call (030) 555 0198 now.", 2: "write to bob@intranet today",
             3: "reach me on +1 (269) 555-3296 4524132264652876 and more", 4: "Version 4.0. has 12 pages from 2021",
             5: None, 6: "", 7: "x" * 300_000 + "@", 8: "1" * 300_000, 9: "mail a.b@mail.example.com or +44 20 7946 0958"}
    df = documents([(i, t, "s") for i, t in texts.items()] + [(None, "10.0.0.1", None)], ", spans int")
    got = {r.doc_id: r for r in find_personal_data(df, model=train_model()).collect()}

    def kinds(i):
        return [s.split(":")[0] for s in got[i].spans.split(",") if s]

    assert kinds(1) == ["phone"] and kinds(2) == ["email"] and "card" in kinds(3)
    assert kinds(4) == kinds(5) == kinds(6) == kinds(7) == []
    assert kinds(9) == ["email", "phone"] and (got[9].n_email, got[9].n_phone) == (1, 1)
    assert got[None].n_ip == 1
    for i, text in texts.items():
        if i not in (7, 8):  # the plain search is quadratic on these
            assert got[i].base_sha256 == hashlib.sha256(_joined(plain_search(text or "")).encode()).hexdigest()
    assert find_personal_data(documents([])).count() == 0
    assert KINDS == ("email", "ip", "card", "phone")
