SELECT * FROM vista_documento WHERE upper(trim(cod_documento_tipo, ' ')) = 'DE70C5A1-6E2B-4F90-8A14-5B7C90E2D003'
