"""Jobs a data team runs over the raw tables.

Every ``*_job(spark, root)`` function reads the raw tables under ``root``
and returns a DataFrame; the building blocks they share are plain
``DataFrame -> DataFrame`` functions in the same modules.
"""
