SELECT * FROM export_pages
