from optiledger.llm.line_dedup import drop_boilerplate


def test_lines_equal_a_plain_count(documents):
    rows = [(i, f"menu\n\nbody {i}\n  menu2 \nmenu", "big") for i in range(50)]
    rows += [(100 + i, f"menu\nonly {i}", "small") for i in range(3)]
    rows += [(200 + i, "rare\nrare" if i == 0 else f"x{i}", None) for i in range(9)]
    rows += [(300, None, "big"), (301, "", "big")]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in drop_boilerplate(documents(rows, ", _kept int")).collect()}
    assert got[7] == ("\nbody 7", 3)
    assert got[101] == ("menu\nonly 1", 0)
    assert got[200] == ("rare\nrare", 0)
    assert got[300] == (None, 0) and got[301] == ("", 0)
    assert len(got) == len(rows)


def test_ratio_is_relative_to_the_site(documents):
    rows = [(i, f"notice\nbody {i}" if i < 10 else f"body {i}", "site") for i in range(100)]
    assert drop_boilerplate(documents(rows), ratio=0.1).where("dropped_lines > 0").count() == 0
    assert drop_boilerplate(documents(rows), ratio=0.09).where("dropped_lines > 0").count() == 10
    assert drop_boilerplate(documents([])).count() == 0


def test_blank_lines_of_windows_text_and_clashing_columns_stay(documents):
    rows = [(i, f"menu\r\n\r\n\t\r\nbody {i}\r", "site") for i in range(40)]
    got = drop_boilerplate(documents(rows, ", _kept int, _site int, _hashes int")).collect()
    assert {(r.text.count("\n"), r.dropped_lines, r._kept, r._site, r._hashes) for r in got} == {(2, 1, 0, 0, 0)}
