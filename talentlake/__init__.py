"""talentlake: job-posting analytics on Spark.

Stored search responses and web pages become bronze postings, model output becomes
validated silver records, and silver loads a Parquet star schema with reports on top.
Every operator is a function from DataFrames to a DataFrame, so a batch job, a
Structured Streaming ``foreachBatch`` and a test all run the same plan.

Subpackages:

* ``functions`` - column expressions and rule vocabularies shared by the operators;
* ``sources``   - readers and writers: captures, bronze, silver, gold, outbox;
* ``operators`` - cleaning, normalisation, eligibility, gates, keys, warehouse loads;
* ``plans``     - reports over the star and the end-to-end batch jobs;
* ``streaming`` - incremental jobs over tables read as streams.
"""

__version__ = "0.1.0"
