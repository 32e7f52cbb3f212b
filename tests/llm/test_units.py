from tollgate.llm import units


def test_tables_are_made_anew_after_they_were_dropped():
    encode = lambda: lambda texts: units.flat([[len(t)] for t in texts])
    first = units.kept_units(("lengths", "a"), encode, 1 << 10)
    assert units.kept_units(("lengths", "a"), encode, 1 << 10) is first
    units.drop_units()
    assert units.kept_units(("lengths", "a"), encode, 1 << 10) is not first
