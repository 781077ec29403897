SELECT source_file, line_no, doc FROM lines WHERE starts_with(source_file, 'trips/json/2020/')
