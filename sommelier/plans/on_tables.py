"""Every job of the library run over the tables of one folder.

Each function takes a session and a folder holding the parquet tables
(``wine_records``, ``model_log``, ``field_names``, ``record_messages``,
``model_messages``, ``record_lines``, ``model_files``, ``embeddings``) and
returns the job's result as a DataFrame. Jobs that write (streams, ingestion,
publishing) write below a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import admission, asof, bundles, catalog, exported, kinds, messages, scoring, stats
from ..session import prepared, scratch_path
from ..sources import csv_lines, model_files, sinks, topics
from . import ingest, jobs, live, review, serving, training, trials


def _t(spark, folder, name):
    return tables.table(spark, folder, name)


def _path(folder, name):
    return f"{folder.rstrip('/')}/{name}.parquet"


@prepared
def split_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.split_bad_messages(_t(spark, folder, "record_messages"),
                                       _t(spark, folder, "model_messages"))


@prepared
def admit_models(spark: SparkSession, folder: str) -> DataFrame:
    return admission.admit_models(_t(spark, folder, "model_log"))


@prepared
def resolve_locations(spark: SparkSession, folder: str) -> DataFrame:
    return admission.resolve_locations(_t(spark, folder, "model_log"), _t(spark, folder, "model_files"))


@prepared
def ingest_record_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_record_messages(spark, _t(spark, folder, "record_messages"),
                                         scratch_path(spark, "ingest-records"))


@prepared
def ingest_model_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_model_messages(spark, _t(spark, folder, "model_messages"),
                                        scratch_path(spark, "ingest-models"))


@prepared
def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return messages.reject_summary(_t(spark, folder, "record_messages"),
                                   _t(spark, folder, "model_messages"))


@prepared
def model_fields(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.model_fields(_t(spark, folder, "model_log"))


@prepared
def model_identity(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.model_identity(_t(spark, folder, "model_log"))


@prepared
def republished_models(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.republished_models(_t(spark, folder, "model_log"))


@prepared
def model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.model_catalog(_t(spark, folder, "model_log"))


@prepared
def model_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.model_field_coverage(_t(spark, folder, "model_log"),
                                        _t(spark, folder, "field_names"))


@prepared
def latest_admitted_models(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.latest_admitted_models(_t(spark, folder, "model_log"))


@prepared
def record_source(spark: SparkSession, folder: str) -> DataFrame:
    """The record topic read as a stream from its start, landed, and read back."""
    work = scratch_path(spark, "record-source")
    jobs.keyed.run_to_end(topics.folder_stream(spark, _path(folder, "record_messages")),
                          f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select(*topics.COLUMNS)


@prepared
def model_source(spark: SparkSession, folder: str) -> DataFrame:
    """The model topic read as a stream from its earliest message, landed, and read back."""
    work = scratch_path(spark, "model-source")
    jobs.keyed.run_to_end(topics.folder_stream(spark, _path(folder, "model_messages")),
                          f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select(*topics.COLUMNS)


@prepared
def scan_records_csv(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = csv_lines.scan_records_csv(_t(spark, folder, "record_lines"))
    return good


@prepared
def scan_model_files(spark: SparkSession, folder: str) -> DataFrame:
    return model_files.scan_model_files(_t(spark, folder, "model_files"))


@prepared
def message_sink(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.message_sink(spark, _t(spark, folder, "record_messages"),
                               _t(spark, folder, "model_messages"),
                               scratch_path(spark, "message-sink"))


@prepared
def result_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Score the records, write the result lines as text and the rows as a table, read back."""
    scored = serving.score_records(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"),
                                   tables.field_map(spark, folder), keep=("record_id",),
                                   served_only=True)
    work = scratch_path(spark, "result-sink")
    lines = serving.result_lines(scored)
    lines.write.mode("errorifexists").parquet(f"{work}/rows")
    written = spark.read.parquet(f"{work}/rows")
    sinks.write_lines(written, f"{work}/text")
    return written


@prepared
def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    m = _t(spark, folder, "record_messages").select(*messages.MESSAGE_KEYS, "value")
    return messages.decode_records(m).drop("value")


@prepared
def decode_models(spark: SparkSession, folder: str) -> DataFrame:
    m = _t(spark, folder, "model_messages").select(*messages.MESSAGE_KEYS, "value")
    return messages.decode_models(m).drop("value")


@prepared
def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    return messages.encode_records(_t(spark, folder, "wine_records"))


@prepared
def encode_models(spark: SparkSession, folder: str) -> DataFrame:
    return messages.encode_models(_t(spark, folder, "model_log"))


def _single(kind: str, with_label: bool):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return scoring.score_single(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"),
                                    tables.field_map(spark, folder), kind, with_label=with_label)
    return run


@prepared
def bind_features(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.bind_features(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"),
                                 tables.field_map(spark, folder))


@prepared
def assemble_tensor(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.assemble_tensor(_t(spark, folder, "wine_records"))


@prepared
def score_linear(spark: SparkSession, folder: str) -> DataFrame:
    return _single("RegressionModel", False)(spark, folder)


@prepared
def score_glm(spark: SparkSession, folder: str) -> DataFrame:
    return _single("GeneralRegressionModel", False)(spark, folder)


@prepared
def score_tree_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _single("TreeRegression", False)(spark, folder)


@prepared
def score_tree_classification(spark: SparkSession, folder: str) -> DataFrame:
    return _single("TreeClassification", True)(spark, folder)


@prepared
def score_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _single("MiningModel", True)(spark, folder)


@prepared
def score_mlp(spark: SparkSession, folder: str) -> DataFrame:
    return _single("NeuralNetwork", True)(spark, folder)


@prepared
def class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.class_probabilities(_t(spark, folder, "wine_records"),
                                       _t(spark, folder, "model_log"), tables.field_map(spark, folder))


@prepared
def extract_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.extract_prediction(_t(spark, folder, "wine_records"),
                                      _t(spark, folder, "model_log"), tables.field_map(spark, folder))


@prepared
def argmax_class(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.argmax_class(_t(spark, folder, "embeddings"))


@prepared
def score_mixed_models(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_mixed_models(_t(spark, folder, "wine_records"),
                                      _t(spark, folder, "model_log"), tables.field_map(spark, folder))


@prepared
def serve_custom_records(spark: SparkSession, folder: str) -> DataFrame:
    return serving.serve_custom_records(_t(spark, folder, "wine_records"),
                                        _t(spark, folder, "model_log"),
                                        tables.field_map(spark, folder), "data_type", "ts",
                                        "record_id")


@prepared
def score_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    return serving.score_csv_records(_t(spark, folder, "record_lines"),
                                     _t(spark, folder, "model_log"), tables.field_map(spark, folder))


@prepared
def asof_join_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return asof.asof_join_keyed(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"))


@prepared
def asof_join_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    return asof.asof_join_broadcast(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"))


@prepared
def unserved_records(spark: SparkSession, folder: str) -> DataFrame:
    return asof.unserved_records(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"))


@prepared
def model_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return stats.model_lifecycle(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"))


@prepared
def state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write each key's current and pending model after all rows as a snapshot table."""
    work = scratch_path(spark, "snapshot")
    stats.state_snapshot(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log")) \
        .write.mode("errorifexists").parquet(work)
    return spark.read.parquet(work)


@prepared
def key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return stats.key_coverage(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"))


@prepared
def serving_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.serving_stats(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"))


@prepared
def running_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.running_stats(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"))


@prepared
def stats_report(spark: SparkSession, folder: str) -> DataFrame:
    return stats.stats_report(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"))


@prepared
def timed_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return serving.timed_scoring(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"),
                                 tables.field_map(spark, folder))


@prepared
def score_records_asof(spark: SparkSession, folder: str) -> DataFrame:
    return serving.score_records_asof(_t(spark, folder, "wine_records"),
                                      _t(spark, folder, "model_log"), tables.field_map(spark, folder))


@prepared
def serving_summary(spark: SparkSession, folder: str) -> DataFrame:
    return serving.serving_summary(_t(spark, folder, "wine_records"),
                                   _t(spark, folder, "model_log"), tables.field_map(spark, folder))


@prepared
def serve_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.serve_keyed(spark, _path(folder, "wine_records"), _path(folder, "model_log"),
                            tables.field_map(spark, folder), scratch_path(spark, "serve-keyed"))


@prepared
def serve_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.serve_broadcast(spark, _path(folder, "wine_records"), _path(folder, "model_log"),
                                tables.field_map(spark, folder), scratch_path(spark, "serve-broadcast"))


@prepared
def query_live_state(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_path(spark, "live-state")
    jobs.serve_keyed(spark, _path(folder, "wine_records"), _path(folder, "model_log"),
                     tables.field_map(spark, folder), work)
    return jobs.query_live_state(spark, work)


@prepared
def stream_serving_stats(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stream_serving_stats(spark, _path(folder, "wine_records"),
                                     _path(folder, "model_log"), scratch_path(spark, "stream-stats"))


@prepared
def keyed_serving_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.keyed_serving_job(spark, _path(folder, "record_messages"),
                                  _path(folder, "model_messages"), tables.field_map(spark, folder),
                                  scratch_path(spark, "keyed-job"))


@prepared
def broadcast_serving_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.broadcast_serving_job(spark, _path(folder, "record_messages"),
                                      _path(folder, "model_messages"),
                                      tables.field_map(spark, folder),
                                      scratch_path(spark, "broadcast-job"))


@prepared
def stats_query_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the keyed job, then report the current model of every key it served."""
    work = scratch_path(spark, "stats-query")
    jobs.keyed_serving_job(spark, _path(folder, "record_messages"),
                           _path(folder, "model_messages"), tables.field_map(spark, folder), work)
    return jobs.stats_query(spark, work)


@prepared
def resume_keyed_serving(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.resume_keyed_serving(spark, _path(folder, "record_messages"),
                                     _path(folder, "model_messages"),
                                     tables.field_map(spark, folder), scratch_path(spark, "resume-keyed"))


@prepared
def resume_broadcast_serving(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.resume_broadcast_serving(spark, _path(folder, "record_messages"),
                                         _path(folder, "model_messages"),
                                         tables.field_map(spark, folder),
                                         scratch_path(spark, "resume-broadcast"))


@prepared
def seeded_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Seed from a snapshot at the middle of the record time range, then serve the rest."""
    from pyspark.sql import functions as F
    bounds = _t(spark, folder, "wine_records").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    cutoff = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    return jobs.seeded_serving(spark, _path(folder, "wine_records"), _path(folder, "model_log"),
                               tables.field_map(spark, folder), cutoff,
                               scratch_path(spark, "seeded"))


@prepared
def record_publisher_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.record_publisher_job(spark, _t(spark, folder, "record_lines"),
                                       scratch_path(spark, "record-publisher"))


@prepared
def model_publisher_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.model_publisher_job(spark, _t(spark, folder, "model_files"),
                                      scratch_path(spark, "model-publisher"))


@prepared
def bundle_tags(spark: SparkSession, folder: str) -> DataFrame:
    return bundles.bundle_tags(_t(spark, folder, "tensor_models"), _t(spark, folder, "bundle_files"))


@prepared
def bundle_signatures(spark: SparkSession, folder: str) -> DataFrame:
    return bundles.bundle_signatures(_t(spark, folder, "tensor_models"), _t(spark, folder, "bundle_files"))


@prepared
def score_custom_model(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the wine records through the hook interface with the library's own kinds."""
    fmap = tables.field_map(spark, folder)
    return kinds.score_custom_model(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"),
                                    kinds.default_kinds(fmap))


@prepared
def score_tensor_graph(spark: SparkSession, folder: str) -> DataFrame:
    return kinds.score_tensor_graph(_t(spark, folder, "wine_records"), _t(spark, folder, "tensor_models"))


@prepared
def version_drift(spark: SparkSession, folder: str) -> DataFrame:
    return serving.version_drift(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"),
                                 tables.field_map(spark, folder))


@prepared
def score_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the wine records with the dense graphs of saved bundles."""
    return bundles.score_bundle(_t(spark, folder, "wine_records"), _t(spark, folder, "tensor_models"),
                                _t(spark, folder, "bundle_files"))


@prepared
def live_serving_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's statistics after each day, read from one job that serves day after day."""
    return live.serve_by_day(spark, _t(spark, folder, "record_messages"), _t(spark, folder, "model_messages"),
                             tables.field_map(spark, folder), scratch_path(spark, "live-serving"))


@prepared
def publish_and_serve_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a running job serves while model files and record files are published to it."""
    return live.publish_and_serve(spark, _t(spark, folder, "record_lines"), _t(spark, folder, "model_files"),
                                  tables.field_map(spark, folder), scratch_path(spark, "publish-and-serve"))


@prepared
def score_exported_models(spark: SparkSession, folder: str) -> DataFrame:
    return exported.score_exported_models(_t(spark, folder, "wine_records"), _t(spark, folder, "exported_models"),
                                          tables.field_map(spark, folder))


@prepared
def roll_back_models(spark: SparkSession, folder: str) -> DataFrame:
    return review.roll_back_models(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"),
                                   tables.field_map(spark, folder))


@prepared
def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    return review.input_drift(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"))


@prepared
def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    return review.evaluate_models(_t(spark, folder, "record_lines"), _t(spark, folder, "model_log"),
                                  tables.field_map(spark, folder))


@prepared
def input_influence(spark: SparkSession, folder: str) -> DataFrame:
    return review.input_influence(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"),
                                  tables.field_map(spark, folder))


@prepared
def serve_waiting_records(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.serve_waiting_records(spark, _path(folder, "wine_records"), _path(folder, "model_log"),
                                      tables.field_map(spark, folder), scratch_path(spark, "serve-waiting"))


@prepared
def trial_serving_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.serve_with_trials(_t(spark, folder, "wine_records"), _t(spark, folder, "model_log"),
                                    tables.field_map(spark, folder), scratch_path(spark, "trial-serving"))


@prepared
def train_and_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    return training.train_and_publish(spark, _t(spark, folder, "record_lines"), tables.field_map(spark, folder),
                                      scratch_path(spark, "train-and-publish"))
