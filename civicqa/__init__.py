"""civicqa: a Spark-native data-quality pipeline for municipal service requests.

Raw feed records are landed as text, typed and normalised (staged layer),
given never-NULL quality flags (flagged layer), and published as a clean fact
table, an agency dimension and a quality summary.  Declarative checks decide
whether each mart may be published.  Every step is a DataFrame transformation,
so Catalyst plans and the cluster executes the whole pipeline.
"""

__version__ = "0.1.0"
