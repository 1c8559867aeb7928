"""Open topics and stores by URI or path, so one setting switches a job's backend."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from delaylab.sources.stores import FolderStore, Store, open_mongo_collection
from delaylab.sources.topics import FolderTopic, KafkaTopic, Topic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a topic from a ``kafka://host:port,host:port/name?option=value`` URI or folder path."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri)
    parsed_uri = urlsplit(uri)
    topic_name = parsed_uri.path.strip("/")
    if not parsed_uri.netloc or not topic_name:
        raise ValueError(
            "A Kafka address needs brokers and a topic: kafka://host:port/name"
        )
    return KafkaTopic(
        spark, parsed_uri.netloc, topic_name, dict(parse_qsl(parsed_uri.query))
    )


def open_store(spark: SparkSession, uri: str) -> Store:
    """Open a store from a ``mongodb://host/database.collection`` URI or folder path."""
    if uri.startswith(("mongodb://", "mongodb+srv://")):
        return open_mongo_collection(spark, uri)
    return FolderStore(spark, uri)
