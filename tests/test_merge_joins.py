"""Joins of tables that grow with the lake must not gather a side for a broadcast, however small Spark takes it to be."""

from menulake.analytics.misspelled import misspelled_names
from menulake.operators.components import component_sizes, connected_components


def stored(spark, folder, rows, schema: str):
    """The rows as a Parquet table, whose size Spark knows."""
    path = str(folder / schema.replace(" ", "_"))
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_misspelled_names_are_found_without_broadcast(spark, tmp_path):
    listings = stored(spark, tmp_path, [(1, "Blue Oven"), (2, "The Very Long Name of a Restaurant by the River")], "id long, name string")
    menus = stored(spark, tmp_path, [("Blue Ovn",)], "name string")
    reviews = stored(spark, tmp_path, [("The Very Long Name of a Restaurent by the River",)], "restaurant_name string")
    found = misspelled_names(listings, menus, reviews)
    assert "Broadcast" not in plan_of(found)
    assert sorted((r.source, r.listing_name, r.distance) for r in found.collect()) == [
        ("menu", "Blue Oven", 1), ("review", "The Very Long Name of a Restaurant by the River", 1)]


def test_components_are_sized_without_broadcast(spark, tmp_path):
    edges = stored(spark, tmp_path, [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c")], "node long, key string")
    sized = component_sizes(connected_components(edges.select("node"), edges))
    assert sorted(map(tuple, sized.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]
    assert "Broadcast" not in plan_of(sized)  # the plan as it ran
