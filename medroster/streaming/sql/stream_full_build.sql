-- uses: full_build
SELECT * FROM full_build
