"""Sources: tables in a data folder, text and CSV files, sockets, message
queues, JDBC databases and the catalog."""
