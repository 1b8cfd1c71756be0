"""The incident table written once per folder equals the lazy ingest of both feeds."""

from riskgrid.operators.spatial import AreaIndex
from riskgrid.plans import ingest
from riskgrid.plans.context import RiskData


def test_written_incidents_equal_the_lazy_ingest(spark, small_dir):
    d = RiskData(spark, small_dir)
    lazy = d.typed_incidents.unionByName(d.text_incidents)
    written = d.incidents
    # A Parquet round trip marks every field nullable; names and types must match.
    assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in lazy.schema]
    assert written.count() == lazy.count() > 0
    assert written.exceptAll(lazy).count() == 0 and lazy.exceptAll(written).count() == 0


def test_shared_instance_per_session_and_folder(spark, small_dir):
    assert RiskData.of(spark, small_dir) is RiskData.of(spark, small_dir)


def test_only_raw_texts_are_shuffled(spark, small_dir):
    """The classes of offences and premises, most of a row's width, are added after every shuffle."""
    d = RiskData.of(spark, small_dir)
    located = ingest.locate_candidates(ingest.typed_candidates(d.tables.typed_feed), d.index)
    plan = ingest.rows_to_write(located, d.taxonomy)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RebalancePartitions":
        plan = plan.children().apply(0)
    shuffled = plan.output().mkString(" ")
    assert "offence_raw" in shuffled and "premise_raw" in shuffled
    assert not [c for c in ("category", "severity", "ppo", "violence", "key1", "locgroup") if c in shuffled]


def test_places_come_before_classes(spark, small_dir):
    """A grid index too large to broadcast shuffles the points: they carry no classes then."""
    d = RiskData.of(spark, small_dir)
    index = AreaIndex(ingest.parse_areas(d.tables.tract_bounds), max_broadcast_cells=0)
    rows = ingest.resolve_candidates(ingest.typed_candidates(d.tables.typed_feed), d.taxonomy, index)
    plan = rows._jdf.queryExecution().optimizedPlan()
    while not (plan.nodeName() == "Join" and "_cands" in plan.output().mkString(" ")):
        plan = plan.children().apply(0)
    assert "offence_raw" in plan.output().mkString(" ") and "category" not in plan.output().mkString(" ")
    same = ["incident_id", "tract_geoid", "category", "key3", "reason"]
    broadcast = ingest.resolve_candidates(ingest.typed_candidates(d.tables.typed_feed), d.taxonomy, d.index)
    assert rows.select(same).exceptAll(broadcast.select(same)).count() == 0
