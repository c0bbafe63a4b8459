"""recaudo: Spark jobs for a debt-collection contact operation.

The package turns a creditor's raw account feeds into contact lists (SMS, e-mail,
automated calls, voice bots), tracks day-by-day account assignment, consolidates
payment files and summarises campaigns. Every job is a lazy DataFrame plan built
from built-in Spark SQL functions; nothing is collected to the driver.

Layout:

- ``functions``  column expressions (cleaning, money, phones, stages, dates, messages)
- ``operators``  DataFrame-to-DataFrame building blocks (filters, reshaping, dedup, order)
- ``sources``    delimited-file readers and writers, export splitting and merging
- ``plans``      the end-to-end jobs, one function per job
- ``streaming``  Structured Streaming versions of the payment and call jobs
"""

__version__ = "0.1.0"
