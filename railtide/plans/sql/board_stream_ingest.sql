-- uses: board_normalize
SELECT * FROM board_normalize
