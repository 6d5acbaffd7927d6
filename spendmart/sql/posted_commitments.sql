-- The posted commitments that have a unit and a valid issue date.
SELECT * FROM commitments WHERE is_posted AND codigoug IS NOT NULL AND issued IS NOT NULL
