"""Runnable jobs: each takes a session and a landed data folder and returns a DataFrame.

Jobs read the landed tables of the folder, apply the library's operators and
return the result lazily; the caller decides whether to collect, count or
write it.  Jobs that maintain stored tables write them under the session's
shared checkpoint folder.
"""
