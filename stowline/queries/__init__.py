"""Ready-made queries: each takes a session and a folder of tables, and returns a DataFrame.

A query is one of the library's jobs or operators with the settings of the standard deployment,
which has a ``local`` and a ``remote`` store instance. Jobs that write get a new folder in the
scratch space as their output; call the job itself to choose the output and the settings.
"""
