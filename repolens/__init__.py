"""repolens: source-repository analytics on Apache Spark.

Ingests commit, file-content and language feeds from topics (Kafka or
directory-backed) in batch or with Structured Streaming, lands them as Parquet
fact tables, and answers questions about one repository or all of them at once:
languages, top contributors, commit counts and frequency, size, lines of code,
file age, fork networks and more. Every operator is a DataFrame -> DataFrame
function built on Spark's public API.
"""

__version__ = "0.1.0"
