"""Serialize models as table rows, with coefficients in ``terms`` and trees in ``nodes``.

The nodes of a large model are split across multiple rows with the same ``run_id``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscope.models.model import ChurnModel, check_broadcast_size
from stayscope.models.trees import LEAF, Tree
from stayscope.operators.scaling import Scaler
from stayscope.schema import FEATURES
from stayscope.sources.tables import SCHEMAS

# Loaded models are broadcast to every executor, so cap how much is loaded at once (about 100 MB).
GROUP_NODES = 2_000_000
GROUP_MODELS = 100

NODES_PER_ROW = 50_000

_FEATURE_NUMBERS = {name: index for index, name in enumerate(FEATURES)}


def _read_trees(nodes: pa.StructArray) -> list[Tree]:
    nodes_pdf = pa.Table.from_struct_array(nodes).to_pandas()
    nodes_pdf["feature"] = (
        nodes_pdf["feature"].map(_FEATURE_NUMBERS).astype(float).fillna(LEAF)
    )
    trees = []
    for _, tree in (
        nodes_pdf.fillna(0).sort_values("node_no", key=abs).groupby("tree_no")
    ):
        get_indices = tree.set_index("node_no").index.get_indexer
        trees.append(
            Tree(
                feature=tree["feature"].to_numpy(np.intp),
                threshold=tree["threshold"].to_numpy(),
                children=np.column_stack(
                    [get_indices(tree["left_no"]), get_indices(tree["right_no"])]
                ),
                gain=tree["gain"].to_numpy(),
                value=tree["leaf_value"].to_numpy(),
            )
        )
    return trees


def load_models(saved_models: DataFrame) -> list[ChurnModel]:
    """Load a small set of models in run ID order, checking their size before collecting them."""
    check_broadcast_size(
        sum(size for (size,) in saved_models.select(F.size("nodes")).collect())
    )
    arrow_table = saved_models.toArrow()
    models = []
    for run_id in sorted(arrow_table["run_id"].unique().to_pylist()):
        model_rows = arrow_table.filter(pc.field("run_id") == run_id)
        row = model_rows.drop_columns("nodes").to_pylist()[0]
        terms = {term.pop("feature"): list(term.values()) for term in row["terms"]}
        center, spread, weight, square_weight = np.array(
            [terms[name] for name in FEATURES]
        ).T
        models.append(
            ChurnModel(
                model_name=row["model_name"],
                link=row["link_kind"],
                scaler=Scaler(center, spread),
                intercept=row["intercept"],
                weight=weight,
                square_weight=square_weight,
                trees=_read_trees(model_rows["nodes"].combine_chunks().flatten()),
                run_id=row["run_id"],
            )
        )
    return models


def iter_model_groups(
    saved_models: DataFrame, max_nodes: int = GROUP_NODES
) -> Iterator[list[ChurnModel]]:
    """Yield all models in run ID order, loading one size-limited group at a time."""

    def load_group(run_ids: list[str]) -> list[ChurnModel]:
        return load_models(saved_models.where(F.col("run_id").isin(run_ids)))

    group, node_count = [], 0
    sizes_df = saved_models.groupBy("run_id").agg(F.sum(F.size("nodes")))
    for run_id, size in (
        sizes_df.coalesce(1).sortWithinPartitions("run_id").toLocalIterator()
    ):
        if group and (node_count + size > max_nodes or len(group) == GROUP_MODELS):
            yield load_group(group)
            group, node_count = [], 0
        group.append(run_id)
        node_count += size
    yield load_group(group)


def assign_model_numbers(saved_models: DataFrame) -> DataFrame:
    """Return each model's run ID and name with a zero-based ``model_no`` in load order."""
    names_df = saved_models.select("run_id", "model_name").dropna(subset="run_id")
    model_no = F.row_number().over(Window.orderBy("run_id")) - 1
    return names_df.dropDuplicates(["run_id"]).withColumn("model_no", model_no)


def _serialize_tree(
    tree_no: int, tree: Tree, node_type: pa.StructType
) -> pa.StructArray:
    is_leaf = tree.feature == LEAF
    columns = [
        pa.array(np.full(len(is_leaf), tree_no)),
        pa.array(np.arange(len(is_leaf))),
        pa.array(np.array(FEATURES)[tree.feature], mask=is_leaf),
        pa.array(tree.threshold, mask=is_leaf),
        pa.array(tree.children[:, 0], mask=is_leaf),
        pa.array(tree.children[:, 1], mask=is_leaf),
        pa.array(tree.gain, mask=is_leaf),
        pa.array(tree.value, mask=~is_leaf),
    ]
    return pa.StructArray.from_arrays(columns, node_type.names).cast(node_type)


def build_model_table(spark: SparkSession, models: Sequence[ChurnModel]) -> DataFrame:
    """Serialize models to a DataFrame that ``load_models`` can read."""
    spark_schema = StructType.fromDDL(SCHEMAS["saved_models"])
    arrow_schema = to_arrow_schema(spark_schema)
    node_type = arrow_schema.field("nodes").type.value_type
    rows = []
    for model in models:
        scaler = model.scaler
        terms = zip(
            FEATURES, scaler.center, scaler.spread, model.weight, model.square_weight
        )
        trees = [
            _serialize_tree(tree_no, tree, node_type)
            for tree_no, tree in enumerate(model.trees)
        ]
        nodes = pa.chunked_array(trees, node_type).combine_chunks()
        values = [
            model.run_id,
            model.model_name,
            model.link,
            model.intercept,
            list(terms),
        ]
        for start in range(0, max(len(nodes), 1), NODES_PER_ROW):
            offsets = [start, min(start + NODES_PER_ROW, len(nodes))]
            columns = [
                *([value] for value in values),
                pa.ListArray.from_arrays(offsets, nodes),
            ]
            rows.append(pa.table(columns, schema=arrow_schema))
    return spark.createDataFrame(pa.concat_tables(rows), spark_schema)
