"""sluice: Spark jobs for a data lake's landing, replication, audit, exploration and regression work.

Every job is a plain function over DataFrames.  Scalar logic lives in
``sluice.functions`` as Column expressions, reusable relational steps in
``sluice.operators``, readers and writers in ``sluice.sources`` and
``sluice.sinks``, the jobs themselves in ``sluice.plans`` and the
Structured Streaming forms in ``sluice.streaming``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
