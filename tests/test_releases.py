import pytest

from marquee.sources.store import Releases


@pytest.fixture
def releases(spark, tmp_path):
    return Releases(spark, f"file://{tmp_path}/models")


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x long")


def train(spark, releases, *values):
    return releases.current_or_new(lambda store: store.write("numbers", numbers(spark, *values)), renew=True)


def read(store):
    return sorted(r["x"] for r in store.read("numbers").collect())


def test_results_of_the_first_training_outlive_the_second(spark, releases):
    assert releases.current() is None
    first = train(spark, releases, 1, 2)
    opened = releases.current().read("numbers")
    train(spark, releases, 3)
    assert read(releases.current()) == [3] and releases.current_number() == 2
    assert read(first) == [1, 2] and sorted(r["x"] for r in opened.collect()) == [1, 2]


def test_a_training_that_stops_early_changes_nothing(spark, releases):
    train(spark, releases, 1)

    def stops(store):
        store.write("numbers", numbers(spark, 9))
        raise RuntimeError("executor lost")

    with pytest.raises(RuntimeError):
        releases.current_or_new(stops, renew=True)
    assert read(releases.current()) == [1] and releases.current_number() == 1
    assert read(releases.current_or_new(stops)) == [1]


def test_an_unfinished_publication_is_passed_over(spark, releases, tmp_path):
    train(spark, releases, 1)
    (tmp_path / "models/published/00000002").write_text("2 abc")
    assert read(releases.current()) == [1]
    train(spark, releases, 5)
    assert read(releases.current()) == [5] and releases.current_number() == 2


def test_going_back_keeps_the_number_of_a_release(spark, releases):
    train(spark, releases, 1)
    train(spark, releases, 2)
    assert read(releases.go_back(1)) == [1] == read(releases.current())
    assert releases.current_number() == 1
    train(spark, releases, 3)
    assert releases.current_number() == 3 and [e.release for e in releases.history()] == [1, 2, 1, 3]
    with pytest.raises(KeyError):
        releases.go_back(7)


def test_tables_of_a_release_are_never_replaced(spark, releases):
    store = train(spark, releases, 1)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.write("numbers", numbers(spark, 2))
