from estatehub.cli import main

raise SystemExit(main())
