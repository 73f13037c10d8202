SELECT * FROM ${rebuild_from_folder}
