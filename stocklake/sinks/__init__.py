"""Writers: catalog namespaces and tables, appends, overwrites, views, CSV exports."""
