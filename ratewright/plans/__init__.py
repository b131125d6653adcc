"""The jobs, in the order in which data flows through them.

``ingest``    delivered CSV files to raw tables, and later deliveries into them
``marts``     cleaning, the modelling tables, data tests and experience reports
``training``  the split, encodings, GLMs and boosted trees
``pricing``   scoring the portfolio, choosing the combination, monitoring and explanations
``quoting``   validating and pricing requests
``cycles``    restartable runs through several of these

A job is a function of a session and a ``source`` folder that returns its result as a DataFrame.
Jobs that keep tables or models also take a ``warehouse`` folder, and jobs that score take the
``models`` folder, which is the source unless named.
"""
