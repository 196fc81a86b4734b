SELECT * FROM vista_documento WHERE upper(trim(cod_documento_tipo, ' ')) = 'FAC70B18-52E6-4D0A-9B33-6C1E84A7F001'
