SELECT * FROM case_files WHERE contains(lower(notes), 'não localizado')
