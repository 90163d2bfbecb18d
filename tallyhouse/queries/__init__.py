"""Ready-made jobs and reports. Each is a function of a session and a folder of input tables (see `inputs`).

Those that store something do it in a new warehouse under the scratch folder, which lasts as long as the
application. To keep a warehouse, use `tallyhouse.plans` or the command line.
"""
