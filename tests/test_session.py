from line_helpers import line_table
from linecraft.session import new_run_dir, work_root
from linecraft.sources.lines import distinct_places


def test_run_dirs_are_fresh_and_under_the_work_root(spark):
    root = work_root(spark)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_distinct_places_keeps_one_copy_per_place(spark):
    lines = line_table(spark, ["x", "x", "y"])
    doubled = lines.unionByName(lines)
    got = sorted(tuple(r) for r in distinct_places(doubled).collect())
    assert got == sorted(tuple(r) for r in lines.collect())
